"""Physical plans: no row-level data through one task, no Python in the scoring
path, and scans that read only the columns and rows a job needs."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import scale_dir
from maillard.operators import scoring
from maillard.operators import similarity as sim
from maillard.plans import extracts
from maillard.sources.tables import Corpus

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scored_table_never_gathers_rows_in_one_task(spark):
    # The uncached plan, so the whole pipeline shows rather than a cached scan.
    plan = physical(extracts.ExtractPlan(spark, scale_dir("sf0.001"), cache=False).scored)
    assert "SinglePartition" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_pooled_scores_gather_only_bucket_counts(spark):
    df = extracts.ExtractPlan(spark, scale_dir("sf0.001"), cache=False).pooled
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    # The corpus-wide prefix sums run over per-bucket counts, not over rows.
    for line in text.splitlines():
        if "SinglePartition" in line:
            assert "Exchange" in line
    assert not any(node in text for node in PYTHON_NODES)


def test_anchor_filter_reaches_the_scan(spark):
    current = sim.current_vectors(Corpus(spark, scale_dir("sf0.001")).text_vectors())
    df = sim.anchors(sim.usable_vectors(current))
    plan = physical(df)
    assert "PushedFilters" in plan and "Food" in plan.split("PushedFilters", 1)[1]


def test_top_k_is_limited_before_the_shuffle(spark):
    scored = extracts.ExtractPlan(spark, scale_dir("sf0.001"), cache=False).scored
    df = scoring.top_by(scored, ["path"], [F.col("Total").desc(), F.col("position")], 10)
    plan = physical(df)
    assert "WindowGroupLimit" in plan
