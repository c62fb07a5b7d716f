"""Jobs over uploaded Word files: table extraction, copies, scoring, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillard.plans.extracts import ExtractPlan
from maillard.plans.publish import default_output, publish_plan
from maillard.operators import summaries
from maillard.session import checkpoint_root, run_folder, written
from maillard.sources import word
from maillard.sources.tables import Corpus


def _scan(spark: SparkSession, root: str) -> DataFrame:
    return word.scan_word_files(Corpus(spark, root).word_files())


def word_plan(spark: SparkSession, root: str, scan: DataFrame | None = None) -> ExtractPlan:
    """The scoring stages over the tables read from Word files (one extraction each); ``scan`` is one that is stored."""
    rows = word.table_scan(_scan(spark, root) if scan is None else scan)
    return ExtractPlan(spark, root, current=rows, stored=scan is not None)


def docx_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every top-level table row of every readable uploaded .docx file."""
    return word.table_scan(_scan(spark, root))


def unreadable_word_files(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded .docx files that cannot be read as Word tables, with the reason."""
    return word.unreadable_files(_scan(spark, root))


def duplicate_word_files(spark: SparkSession, root: str) -> DataFrame:
    """Uploads whose bytes equal another upload's, with the count of copies and the original.

    Files are grouped by (length, SHA-256 of the bytes), a partial aggregate;
    the group figures are joined back, so a large group of copies is never
    gathered in one task.
    """
    files = Corpus(spark, root).word_files().where(F.col("content").isNotNull()).select(
        "path", "length", F.length("content").alias("_n"), F.sha2("content", 256).alias("_h")
    )
    groups = files.groupBy("_n", "_h").agg(
        F.count(F.lit(1)).alias("_c"), F.min("path").alias("original")
    ).where(F.col("_c") > 1)
    return files.join(groups, ["_n", "_h"], "inner").select(
        "path", "length", (F.col("_c") - 1).alias("copies"), "original"
    )


def word_file_scored_table(spark: SparkSession, root: str) -> DataFrame:
    """The scored table of every accepted uploaded Word file."""
    return word_plan(spark, root).scored


def word_file_summary_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean sums per cooking method for every accepted Word file."""
    plan = word_plan(spark, root)
    return summaries.summary_by_label(plan.summed, plan.methods)


def publish_word_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole job on uploaded Word files; returns one manifest row per .docx path."""
    checkpoint_root(spark)
    scan = written(_scan(spark, root), run_folder(spark, "word-rows"))
    plan = word_plan(spark, root, scan)
    out = out or default_output(spark, "published-word-files", root)
    files = word.docx_files(Corpus(spark, root).word_files()).select("path")
    return publish_plan(plan, files, word.unreadable_files(scan), out)
