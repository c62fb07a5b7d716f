"""Scoring rows against their whole group: sums, percentiles, z-scores, positions.

A group is one file's table, or the whole corpus. Files of ordinary size are shuffled
once and scored with windows over the file. A large file, or the whole corpus, can hold
far more rows than one task should, so no window there is partitioned only by the group.
Its ranks come from prefix sums over order-preserving buckets (``maillard.functions.buckets``):

1. count rows per distinct (group, value): heavy ties collapse to one row;
2. total those counts per (group, bucket) and prefix-sum the buckets of each
   group - a table of at most a few thousand rows per group;
3. rank values inside each (group, bucket) - one bounded task per bucket;
4. join the per-value results back to the rows on (group, value).

Statistics (mean, sample deviation, count) are partial aggregates per group,
attached to the small bucket table rather than to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maillard.functions.buckets import text_bucket, value_bucket
from maillard.sources.catalogue import SUM_PREFIXES, Measures, scored_columns


def add_group_sums(df: DataFrame, measures: Measures) -> DataFrame:
    """Add Total and the two subtotals: nulls skipped, left to right in catalogue order."""
    sums = {}
    for name, cols in measures.groups().items():
        expr = F.lit(0.0)
        for c in cols:
            expr = expr + F.coalesce(F.col(c), F.lit(0.0))
        sums[name] = expr
    return df.withColumns(sums)


def _unpivot(df: DataFrame, keys: Sequence[str], group: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Long form (group..., keys..., metric, x) of the value columns."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("x")) for c in value_cols])
    ).alias("s")
    return df.select(*group, *keys, stacked).select(*group, *keys, "s.metric", "s.x")


def value_ranks(long: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per (group, metric, x): tie-averaged percentile and z-score.

    ``long`` holds (group..., metric, x). Nulls are left out of n, mean and
    deviation and get no row. Percentile = 100 (below + (ties + 1) / 2) / n;
    Zscore = (x - mean) / sample deviation, null when undefined or zero.
    """
    g = [*group, "metric"]
    values = long.where(F.col("x").isNotNull())
    distinct = values.groupBy(*g, "x").agg(F.count(F.lit(1)).alias("ties"))
    stats = values.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("sd"),
    )
    distinct = distinct.withColumn("bucket", value_bucket(F.col("x")))
    buckets = distinct.groupBy(*g, "bucket").agg(F.sum("ties").alias("in_bucket"))
    before = Window.partitionBy(*g).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("offset", F.coalesce(F.sum("in_bucket").over(before), F.lit(0)))
    buckets = buckets.join(stats, g, "inner").drop("in_bucket")
    within = Window.partitionBy(*g, "bucket").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    ranked = distinct.join(buckets, [*g, "bucket"], "inner").withColumn(
        "below", F.col("offset") + F.coalesce(F.sum("ties").over(within), F.lit(0))
    )
    return ranked.select(
        *g,
        "x",
        (F.lit(100.0) * (F.col("below") + (F.col("ties") + F.lit(1)) / F.lit(2.0)) / F.col("n")).alias("pct"),
        F.try_divide(F.col("x") - F.col("mean"), F.col("sd")).alias("z"),
    )


def attach_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    group: Sequence[str],
    sums: dict[str, str],
) -> DataFrame:
    """Add ``<prefix>Percentile`` and ``<prefix>Zscore`` for each sum column.

    ``keys`` identify a row; ``group`` (possibly empty) is the population.
    Only a narrow long table of (keys, metric, x) is shuffled; the wide rows
    meet the results once, on their keys.
    """
    long = _unpivot(df, keys, group, list(sums))
    ranks = value_ranks(long.select(*group, "metric", "x"), group)
    per_row = long.join(ranks, [*group, "metric", "x"], "left")
    aggs = []
    for col, prefix in sums.items():
        aggs.append(F.max(F.when(F.col("metric") == col, F.col("pct"))).alias(f"{prefix}Percentile"))
        aggs.append(F.max(F.when(F.col("metric") == col, F.col("z"))).alias(f"{prefix}Zscore"))
    wide = per_row.groupBy(*group, *keys).agg(*aggs)
    return df.join(wide, [*group, *keys], "left")


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence, bucket: Column, name: str) -> DataFrame:
    """Number rows 1..n within ``group`` by ``order`` (a total order).

    ``bucket`` must be monotone in ``order``: rows earlier in the order never
    get a larger bucket. Buckets are counted and prefix-summed per group (a
    small table), then each (group, bucket) is numbered in its own task.
    """
    staged = df.withColumn("_bucket", bucket)
    counts = staged.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_in"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_in").over(before), F.lit(0))).drop("_in")
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    joined = staged.join(counts, [*group, "_bucket"], "inner")
    return joined.withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("int")).drop(
        "_bucket", "_offset"
    )


def attach_position(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "position") -> DataFrame:
    """Number rows by (Category, Food, ...) ascending; buckets split on Category
    and a byte prefix of Food, so one large table spreads over many tasks."""
    bucket = F.struct(F.col("Category").alias("b0"), text_bucket(F.col("Food")).alias("b1"))
    return number_rows(df, group, [F.col(c) for c in order], bucket, name)


SCORED_ORDER = ["Category", "Food", "row_index"]
# Files with more rows than this are ranked by buckets instead of windows over the whole file.
WHOLE_FILE_ROWS = 100_000


def score_whole_files(rows: DataFrame, sums: dict[str, str]) -> DataFrame:
    """Percentiles, z-scores and positions within each file, after one shuffle of the rows by file."""
    file = Window.partitionBy("path")
    for col, prefix in sums.items():
        x = F.col(col)
        by_value = file.orderBy(x.asc_nulls_last())
        below = F.rank().over(by_value) - F.lit(1)
        ties = F.count(x).over(by_value) - below
        percentile = F.lit(100.0) * (below + (ties + F.lit(1)) / F.lit(2.0)) / F.count(x).over(file)
        zscore = F.try_divide(x - F.avg(x).over(file), F.stddev_samp(x).over(file))
        rows = rows.withColumns({f"{prefix}Percentile": F.when(x.isNotNull(), percentile), f"{prefix}Zscore": zscore})
    return rows.withColumn("position", F.row_number().over(file.orderBy(*SCORED_ORDER)))


def score_rows(typed: DataFrame, measures: Measures, pooled: bool = False) -> DataFrame:
    """Typed rows -> scored rows (path, row_index, position and the twenty columns).

    ``pooled=False`` scores each file's table on its own; ``pooled=True``
    scores all rows as one population and positions them corpus-wide.
    """
    rows, sums = add_group_sums(typed, measures), dict(SUM_PREFIXES)
    if pooled:
        scored = attach_percentiles(rows, ["path", "row_index"], [], sums)
        scored = attach_position(scored, [], ["Category", "Food", "path", "row_index"])
    else:
        # At most one path for so many rows, which is small enough to broadcast.
        large = F.broadcast(typed.groupBy("path").count().where(F.col("count") > WHOLE_FILE_ROWS).select("path"))
        ranked = attach_percentiles(rows.join(large, "path", "left_semi"), ["row_index"], ["path"], sums)
        scored = score_whole_files(rows.join(large, "path", "left_anti"), sums).unionByName(attach_position(ranked, ["path"], SCORED_ORDER))
    return scored.select("path", "row_index", "position", *scored_columns(measures))


def top_by(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows per group by ``order``, numbered 1..k in ``name``.

    ``row_number() <= k`` lets Spark plan a partial group limit before the
    shuffle: each task forwards at most k rows per group, so a very large group
    costs k rows per task rather than the whole group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
