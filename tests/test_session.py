"""What writing a stage leaves behind."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import scale_dir
from maillard.plans.extracts import ExtractPlan
from maillard.session import WRITING, written


def test_a_written_table_leaves_no_shuffle_and_no_settings(spark, tmp_path):
    before = {name: spark.conf.get(name, None) for name in WRITING}
    # The number of the next shuffle tells which ones the write made.
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    first = spark.sparkContext._jsc.sc().newShuffleId()
    table = written(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), str(tmp_path / "table"))
    last = spark.sparkContext._jsc.sc().newShuffleId()
    assert table.count() == 7 and last > first + 1
    assert not any(tracker.containsShuffle(k) for k in range(first + 1, last))
    assert {name: spark.conf.get(name, None) for name in WRITING} == before


def test_stored_current_rows_are_not_copied(spark, tmp_path):
    root = scale_dir("sf0.001")
    rows = written(ExtractPlan(spark, root).current, str(tmp_path / "current"))
    plan = ExtractPlan(spark, root, current=rows, stored=True)
    assert plan.current.inputFiles() == rows.inputFiles()
    assert plan.typed.count() == ExtractPlan(spark, root).typed.count()
