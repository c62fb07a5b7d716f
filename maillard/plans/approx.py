"""Approximate corpus figures at lower cost than the exact jobs.

Percentiles: one pass builds a quantile sketch of each sum (``percentile_approx``,
rank error 1/10000) and reads 1001 cut points; a second, map-only pass places
every row among the cut points with ``Bucketizer`` (binary search in the JVM).
No row is shuffled and no row is left out. The estimate is a monotone
function of the value, so equal sums get equal percentiles and larger sums
never get smaller ones; its error is about 0.1 percentage point.

Distinct foods: HyperLogLog++ (``approx_count_distinct``) per category.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maillard.operators.scoring import add_group_sums
from maillard.plans.extracts import ExtractPlan
from maillard.sources.catalogue import SUM_PREFIXES

GRID = 1000
SKETCH_ACCURACY = 10000
DISTINCT_RSD = 0.005


def _cut_tables(cuts: list[float]) -> tuple[list[float], list[int], list[int]]:
    """Distinct cut values with, for each, how many cuts lie below and at or below it."""
    distinct = sorted(set(cuts))
    lt, le = [], []
    ordered = sorted(cuts)
    i = 0
    for d in distinct:
        while i < len(ordered) and ordered[i] < d:
            i += 1
        lt.append(i)
        j = i
        while j < len(ordered) and ordered[j] <= d:
            j += 1
        le.append(j)
    return distinct, lt, le


def _estimate(x: Column, bucket: Column, cuts: list[float]) -> Column:
    distinct, lt, le = _cut_tables(cuts)
    d_arr, lt_arr, le_arr = F.lit(distinct), F.lit(lt), F.lit(le)
    b = bucket.cast("int")
    rank = (
        F.when(b == 0, F.lit(0.0))
        .when(x == F.element_at(d_arr, b), (F.element_at(lt_arr, b) + F.element_at(le_arr, b)) / F.lit(2.0))
        .otherwise(F.element_at(le_arr, b).cast("double"))
    )
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(100.0) * rank / F.lit(float(len(cuts))))


def approx_percentiles(rows: DataFrame, sums: dict[str, str]) -> DataFrame:
    """Add ``<prefix>Percentile`` estimates for each sum column over all rows."""
    probs = [i / GRID for i in range(GRID + 1)]
    sketch = rows.agg(*[F.percentile_approx(c, probs, SKETCH_ACCURACY).alias(c) for c in sums]).collect()[0]
    cuts = {c: [float(v) for v in sketch[c]] if sketch[c] is not None else [] for c in sums}
    usable = {c: v for c, v in cuts.items() if v}
    out = rows
    if usable:
        splits = [[float("-inf")] + sorted(set(v)) + [float("inf")] for v in usable.values()]
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=list(usable),
            outputCols=[f"_b_{c}" for c in usable],
            handleInvalid="keep",
        )
        out = bucketizer.transform(out)
    for c, prefix in sums.items():
        if c in usable:
            out = out.withColumn(f"{prefix}Percentile", _estimate(F.col(c), F.col(f"_b_{c}"), usable[c]))
        else:
            out = out.withColumn(f"{prefix}Percentile", F.lit(None).cast("double"))
    return out.drop(*[f"_b_{c}" for c in usable])


def approx_pooled_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Corpus-wide percentiles of the three sums for every scored row, estimated."""
    plan = ExtractPlan(spark, root)
    rows = add_group_sums(plan.typed, plan.measures)
    est = approx_percentiles(rows, dict(SUM_PREFIXES))
    return est.select(
        "path", "row_index", "TotalPercentile", "CrosslinkingPercentile", "NonCrosslinkingPercentile"
    )


def approx_distinct_foods(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct food names per category, over all accepted tables."""
    typed = ExtractPlan(spark, root).typed
    return typed.groupBy("Category").agg(
        F.approx_count_distinct("Food", DISTINCT_RSD).alias("distinct_foods")
    )
