"""Approximate corpus figures stay within their stated bounds of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import scale_dir
from maillard.plans import approx, extracts

PCT = ["TotalPercentile", "CrosslinkingPercentile", "NonCrosslinkingPercentile"]
SUMS = ["Total", "CrosslinkingSubtotal", "NonCrosslinkingSubtotal"]


def test_approx_percentiles_within_one_point(spark):
    root = scale_dir("sf0.01")
    est = approx.approx_pooled_percentiles(spark, root).toPandas()
    exact = extracts.pooled_scored_table(spark, root).select("path", "row_index", *SUMS, *PCT).toPandas()
    m = est.merge(exact, on=["path", "row_index"], suffixes=("", "_exact"))
    assert len(m) == len(est) == len(exact)
    for pct, total in zip(PCT, SUMS):
        assert (m[pct] - m[pct + "_exact"]).abs().max() <= 1.0
        assert m[pct].between(0, 100).all()
        by_value = m.groupby(total)[pct].nunique()
        assert (by_value == 1).all()
        ordered = m.sort_values(total)[pct].to_numpy()
        assert (ordered[1:] >= ordered[:-1]).all()


def test_approx_distinct_foods_within_bound(spark):
    root = scale_dir("sf0.01")
    est = approx.approx_distinct_foods(spark, root).toPandas()
    exact = (
        extracts.scored_table(spark, root).groupBy("Category").agg(F.countDistinct("Food").alias("exact")).toPandas()
    )
    m = est.merge(exact, on="Category", how="outer")
    assert m["distinct_foods"].notna().all() and m["exact"].notna().all()
    within = (m["distinct_foods"] - m["exact"]).abs() <= 0.02 * m["exact"] + 1
    assert within.mean() >= 0.95
