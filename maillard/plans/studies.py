"""Jobs that find out which uploaded files bring the same study."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillard.operators import studies
from maillard.plans.extracts import ExtractPlan
from maillard.plans.publish import page_documents, page_records
from maillard.session import run_folder, written
from maillard.sources import word
from maillard.sources.commits import CommitLog
from maillard.sources.pages import PageStore
from maillard.sources.tables import Corpus


def uploaded_names(files: DataFrame) -> DataFrame:
    """The food names of every readable upload, kept because grouping reads them several times.

    The rows are written first: header and names are found apart, and each file is to be parsed once.
    """
    scan = written(word.scan_word_files(files), run_folder(files.sparkSession, "word-rows"))
    return studies.food_names(word.table_scan(scan)).persist(StorageLevel.MEMORY_AND_DISK)


def file_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of uploads, not byte-identical, that share at least half of their food names."""
    files = Corpus(spark, root).uploads()
    prints = word.docx_files(files).select("path", F.sha2("content", 256).alias("print"))
    return studies.similar_files(uploaded_names(files), prints)


def latest_study_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every upload with its study, the number of uploads of that study, and whether it is the newest."""
    files = Corpus(spark, root).uploads()
    found = studies.study_of(uploaded_names(files)).join(files.select("path", "modification_time"), "path")
    return found.join(studies.newest(found, "study"), "study").select("path", "study", "files", (F.col("path") == F.col("newest")).alias("latest"))


class StudyPages:
    """Published pages of the newest valid upload of every study, under one folder.

    Beside the pages lies a table of all uploads with their status and, for those in
    quarantine, the reason. Each publication replaces both.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str):
        self.spark, self.root = spark, root
        self.pages = PageStore(spark, f"{folder}/pages")
        self.status = CommitLog(spark, f"{folder}/status")

    def uploads(self) -> DataFrame:
        """(path, study, status, scored_rows, reason) of every upload, as last published."""
        return self.spark.read.parquet(self.status.state()["uploads"])

    def publish(self, files: DataFrame, changed: DataFrame | None = None) -> None:
        """Make the pages show ``files``, all uploads so far.

        With ``changed``, the paths (path) that are new or replaced since the last publication,
        only documents that are new or different are written, and those of uploads that are
        superseded or no longer valid are withdrawn.
        """
        scan = written(word.scan_word_files(files), run_folder(self.spark, "word-rows"))
        rows = word.table_scan(scan)
        plan = ExtractPlan(self.spark, self.root, current=rows, stored=True)
        folder = self.status.new_folder()
        uploads = written(self._judged(files, scan, plan), folder)
        chosen = uploads.where("status = 'published'").select("path")
        withdrawn = None
        if changed is not None:
            shown = self.pages.shown().select("path")
            withdrawn = shown.join(chosen, "path", "left_anti")
            same = shown.join(changed.select("path"), "path", "left_anti")
            chosen = chosen.join(same, "path", "left_anti")
        new = ExtractPlan(self.spark, self.root, current=rows.join(chosen, "path", "left_semi"))
        self.pages.publish(page_records(new), page_documents(chosen), withdrawn)
        self.status.commit({"uploads": folder})

    def _judged(self, files: DataFrame, scan: DataFrame, plan: ExtractPlan) -> DataFrame:
        names = studies.food_names(word.table_scan(scan)).persist(StorageLevel.MEMORY_AND_DISK)
        checks = plan.checks.select("path", F.coalesce("reason", F.lit("")).alias("fault"))
        found = (
            word.docx_files(files).groupBy("path").agg(F.max("modification_time").alias("modification_time"))
            .join(studies.study_of(names), "path", "left")
            .join(word.unreadable_files(scan).withColumnRenamed("reason", "unreadable"), "path", "left")
            .join(checks, "path", "left")
        )
        # A readable file without any table row has nothing to check.
        reason = F.coalesce("unreadable", "fault", F.lit("no table"))
        found = found.select("path", "study", "modification_time", "unreadable", F.nullif(reason, F.lit("")).alias("reason"))
        newest = studies.newest(found.where("reason is null and study is not null"), "study").select("study", "newest")
        status = (
            F.when(F.col("unreadable").isNotNull(), "unreadable").when(F.col("reason").isNotNull(), "rejected")
            .when(F.col("study").isNull() | (F.col("path") == F.col("newest")), "published").otherwise("superseded")
        )
        sizes = plan.typed.groupBy("path").agg(F.count("*").alias("n"))
        judged = found.join(newest, "study", "left").withColumn("status", status).join(sizes, "path", "left")
        size = F.when(F.col("status") == "published", F.coalesce("n", F.lit(0))).otherwise(0).cast("long")
        return judged.select("path", "study", "status", size.alias("scored_rows"), "reason")


def update_published_studies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the first upload folder, then bring the pages up to date with the late uploads.

    Each study shows its newest valid upload. Returns every upload with its study, status and
    number of published rows.
    """
    corpus = Corpus(spark, root)
    published = StudyPages(spark, root, out or run_folder(spark, "studies"))
    published.publish(corpus.word_files())
    published.publish(corpus.uploads(), changed=corpus.late_uploads())
    return published.uploads().drop("reason")
