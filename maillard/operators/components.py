"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillard.session import remove_written, run_folder, written


def least_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Give every node the least node it can reach: ``nodes`` (node) -> (node, root).

    ``links`` holds (a, b), each pair once, in any direction. Every node points at a
    smaller or equal one, itself at first. In a round, a node and the one it points at
    are moved to the least node found two steps from its neighbours, and pointers are
    shortened by one step. Chains thus shrink by a constant factor in each round, so the
    number of rounds grows with the logarithm of their length. A round is three joins
    and a minimum by node, which Spark starts before the shuffle, so a node with very
    many links is no burden for one task. No list of nodes leaves the executors.
    """
    spark, folder = nodes.sparkSession, run_folder(nodes.sparkSession, "components")
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("way")
    both = written(links.where("a != b").select(ways).select("way.*").distinct(), f"{folder}/links")
    points = written(nodes.select("node", F.col("node").alias("root")).distinct(), f"{folder}/0")
    done, k = False, 0
    while not done:
        ahead = points.select(F.col("node").alias("root"), F.col("root").alias("far"))
        far = points.join(ahead, "root")
        near = both.join(far.select(F.col("node").alias("b"), "far"), "b").groupBy(F.col("a").alias("node")).agg(F.min("far").alias("near"))
        found = far.join(near, "node", "left").withColumn("least", F.least("far", "near"))
        offers = found.select("node", "least").union(found.select("root", "least"))
        moved = offers.groupBy("node").agg(F.min("least").alias("root"))
        k += 1
        later = written(moved, f"{folder}/{k}")
        done = later.join(points, ["node", "root"], "left_anti").isEmpty()
        remove_written(spark, f"{folder}/{k - 1}")
        points = later
    remove_written(spark, f"{folder}/links")
    return points
