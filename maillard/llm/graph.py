"""Connected components of a graph of links between numbered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillard.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach, as (node, component), from links (a, b).

    Every round hangs the larger neighbours of each node on its least neighbour, then each node
    and its smaller neighbours on the least of them, until all hang on the least of their
    component. A chain of n nodes takes a number of rounds that grows with log(n). Each
    round is written to the shared folder. Nodes without links don't appear.
    """
    folder = run_folder(links.sparkSession, "components")

    def written(pairs: DataFrame, k: int) -> DataFrame:
        # A checkpoint keeps the planner's size estimate, and every join multiplies it: after some
        # rounds the number alone has millions of digits. A table that is read has its real size.
        pairs.write.parquet(f"{folder}/{k}")
        return pairs.sparkSession.read.schema(pairs.schema).parquet(f"{folder}/{k}")

    def hung(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if larger else pairs
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.struct("a").alias("key"), F.least("a", "least").alias("least"))
        moved = both.withColumn("key", F.struct("a")).join(least, "key")
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("key.a", F.col("least").alias("b")))
        return moved.filter("a > b").distinct()

    state = lambda pairs: pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    pairs, k = written(pairs, 0), 0
    before, now = None, state(pairs)
    while now != before:
        k += 1
        pairs = written(hung(hung(pairs, True), False), k)
        before, now = now, state(pairs)
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
