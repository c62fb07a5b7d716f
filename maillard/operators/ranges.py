"""Ranks and medians within groups of any size.

A group may hold a third of all rows, so it can't be sorted in one task, and fixed buckets
(of a value's size, or a text's first letters) keep their share of the rows as the data
grows. Here Spark samples the full sort key, group first, and cuts the rows into ranges of
about equal length. Totals by range, a small table, then give every row the rank at which
its range begins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maillard.session import run_folder, written


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[str], count: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``count`` over the rows before this one in its group.

    ``order`` must be unique within a group. The ranges are written before they are
    counted, because another run of the same sampling could cut them elsewhere.
    """
    keyed = df.withColumn("_count", count.cast("long"))
    cut = keyed.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id())
    cut = written(cut, run_folder(df.sparkSession, "ranges"))
    totals = cut.groupBy(*group, "_range").agg(F.sum("_count").alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*group, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_start") + F.coalesce(F.sum("_count").over(within), F.lit(0))
    return cut.join(starts, [*group, "_range"]).withColumn(name, before).drop("_count", "_range", "_start")


def medians(df: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """The exact median of ``value`` per group: (group..., name).

    The middle value, or half the sum of the two middle ones. Nulls don't count; a group
    without values is absent. Of one or two values, or only equal ones, the median lies
    halfway between the least and the greatest. In other groups equal values are counted
    before they are ordered, and the middle is found from the counts, so no group is gathered.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_ties"))
    bounds = values.groupBy(*group).agg(F.sum("_ties").alias("_n"), F.min(value).alias("_least"), F.max(value).alias("_greatest"))
    simple = (F.col("_n") <= 2) | (F.col("_least") == F.col("_greatest"))
    halfway = bounds.where(simple).select(*group, ((F.col("_least") + F.col("_greatest")) / 2).alias(name))
    sizes = bounds.where(~simple).select(*group, "_n")
    ordered = running_total(values.join(sizes, list(group)), group, [value], F.col("_ties"), "_before")
    holds = lambda rank: (rank > F.col("_before")) & (rank <= F.col("_before") + F.col("_ties"))
    lower, upper = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    middle = ordered.withColumn("_hits", holds(lower).cast("int") + holds(upper).cast("int")).where("_hits > 0")
    return halfway.unionByName(middle.groupBy(*group).agg((F.sum(F.col(value) * F.col("_hits")) / 2).alias(name)))


# Groups with more rows than this are ranked in ranges instead of being gathered.
WHOLE_GROUP_ROWS = 100_000


def column_medians(df: DataFrame, group: Sequence[str], columns: Sequence[str], whole: int = WHOLE_GROUP_ROWS) -> DataFrame:
    """The exact medians of several columns per group: (group..., columns...), null without values.

    The rows are shuffled once, as they are, and groups of ordinary size are gathered. Only the
    few groups of more than ``whole`` rows are taken apart by column (see ``medians``). Columns
    of ``group`` must not be null.
    """
    counts = df.groupBy(*group).agg(F.count("*").alias("_n")).where(F.col("_n") > whole).select(*group)
    large = F.broadcast(written(counts, run_folder(df.sparkSession, "large-groups")))
    found = df.join(large, list(group), "left_anti").repartition(*group).groupBy(*group).agg(*[F.median(c).alias(c) for c in columns])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).alias("_value")) for c in columns])).alias("_cell")
    values = df.join(large, list(group), "left_semi").select(*group, cells).select(*group, "_cell.*")
    middle = medians(values, [*group, "_column"], "_value", "_value")
    wide = middle.groupBy(*group).agg(*[F.max(F.when(F.col("_column") == c, F.col("_value"))).alias(c) for c in columns])
    return found.unionByName(large.join(wide, list(group), "left"))
