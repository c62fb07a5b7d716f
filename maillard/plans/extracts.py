"""Jobs over extracted table rows: current rows, validation, scoring, summaries.

Each job is a function of ``(spark, root)``, where ``root`` is a corpus folder
holding the input tables; it returns a lazy DataFrame. ``ExtractPlan`` builds
the shared stages once per job so that related outputs share one lineage.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillard.operators import extracts as ex
from maillard.operators import scoring, search, summaries
from maillard.operators import tables as tb
from maillard.session import shared_stage
from maillard.sources.catalogue import Measures, published_names, read_methods, scored_columns
from maillard.sources.tables import Corpus


@lru_cache(maxsize=64)
def corpus_config(spark: SparkSession, root: str) -> tuple[Measures, tuple[str, ...]]:
    """The measure catalogue and label vocabulary of a corpus folder, read once per session.

    Both are fixed configuration tables (9 and 12 rows), so every job of the
    same folder shares one read of each.
    """
    corpus = Corpus(spark, root)
    return Measures.from_table(corpus.measure_catalogue()), tuple(read_methods(corpus.method_vocab()))


class ExtractPlan:
    """The stages from raw row extractions to scored tables, built lazily."""

    def __init__(self, spark: SparkSession, root: str, extracts: DataFrame | None = None,
                 current: DataFrame | None = None, cache: bool = True, stored: bool = False):
        """``extracts`` replaces the row_extracts table; ``current`` replaces the
        current rows outright (rows of one extraction per path, e.g. Word files);
        ``stored`` says that they are read from a table, which needs no copy.

        With ``cache`` the current rows, table checks, typed rows and scored
        rows are written when they are first used (see ``shared_stage``): later
        stages and jobs read them several times, and without it each branch of
        a plan would recompute them.
        """
        self.spark = spark
        self.corpus = Corpus(spark, root)
        self._extracts = extracts
        self._current = current
        self._cache = cache
        self._stored = stored

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return shared_stage(df, name) if self._cache else df

    @cached_property
    def measures(self) -> Measures:
        return corpus_config(self.spark, self.corpus.root)[0]

    @cached_property
    def methods(self) -> list[str]:
        return list(corpus_config(self.spark, self.corpus.root)[1])

    @cached_property
    def extracts(self) -> DataFrame:
        return self._extracts if self._extracts is not None else self.corpus.row_extracts()

    @cached_property
    def current(self) -> DataFrame:
        if self._current is not None:
            return self._current if self._stored else self._keep(self._current, "current-rows")
        return self._keep(ex.current_rows(self.extracts), "current-rows")

    @cached_property
    def checks(self) -> DataFrame:
        return self._keep(tb.table_checks(self.current, self.measures), "table-checks")

    @cached_property
    def typed(self) -> DataFrame:
        return self._keep(tb.typed_rows(self.current, self.checks, self.measures), "typed-rows")

    @cached_property
    def summed(self) -> DataFrame:
        """Typed rows with their three sums, for jobs that need no percentiles or positions."""
        return scoring.add_group_sums(self.typed, self.measures)

    @cached_property
    def scored(self) -> DataFrame:
        return self._keep(scoring.score_rows(self.typed, self.measures), "scored-rows")

    @cached_property
    def pooled(self) -> DataFrame:
        return scoring.score_rows(self.typed, self.measures, pooled=True)

    @property
    def published_columns(self) -> list[str]:
        return scored_columns(self.measures)

    @property
    def published_names(self) -> list[str]:
        return published_names(self.measures)

    @cached_property
    def summary(self) -> DataFrame:
        return summaries.summary_by_label(self.summed, self.methods)


def current_row_extracts(spark: SparkSession, root: str) -> DataFrame:
    """The current row set: each file's latest extraction, re-deliveries once."""
    return ExtractPlan(spark, root).current


def extraction_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Rows changed, added or removed between each file's last two extractions."""
    return ex.extraction_revisions(Corpus(spark, root).row_extracts())


def promote_header(spark: SparkSession, root: str) -> DataFrame:
    """Every current table's data rows as named text columns, matched by header name."""
    p = ExtractPlan(spark, root)
    return tb.promote_header(p.current, p.measures)


def rejected_tables(spark: SparkSession, root: str) -> DataFrame:
    """Files whose current measurement table fails validation, with the first reason."""
    p = ExtractPlan(spark, root)
    return tb.rejected_tables(p.checks)


def malformed_measure_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed measure cell of tables with a usable header, for upstream fixes."""
    p = ExtractPlan(spark, root)
    return tb.malformed_cells(p.current, p.measures)


def header_variants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct header layouts of the measurement tables and the files using each."""
    p = ExtractPlan(spark, root)
    return tb.header_variants(p.current, p.measures)


def cast_measures(spark: SparkSession, root: str) -> DataFrame:
    """The nine measures of every accepted table as doubles ('nan' as null)."""
    p = ExtractPlan(spark, root)
    return p.typed.select("path", "row_index", *p.measures.columns)


def scored_table(spark: SparkSession, root: str) -> DataFrame:
    """Per file: group sums with tie-averaged percentiles and z-scores, positioned."""
    return ExtractPlan(spark, root).scored


def pooled_scored_table(spark: SparkSession, root: str) -> DataFrame:
    """All accepted rows of all files scored as one population."""
    return ExtractPlan(spark, root).pooled


def summary_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Per file: count and mean sums per cooking method read from the food name."""
    p = ExtractPlan(spark, root)
    return summaries.summary_by_label(p.summed, p.methods)


def summary_by_label_qualified(spark: SparkSession, root: str) -> DataFrame:
    """As the label summary, also counting qualified suffixes like '(lean, boiled)'."""
    p = ExtractPlan(spark, root)
    return summaries.summary_by_label(p.summed, p.methods, qualified=True)


def pooled_summary_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Count and mean sums per cooking method over the whole corpus."""
    p = ExtractPlan(spark, root)
    return summaries.summary_by_label(p.summed, p.methods, per_path=False)


def food_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every scored food with its default and qualified cooking-method label."""
    p = ExtractPlan(spark, root)
    return summaries.label_rows(p.summed, p.methods)


def unlabelled_foods(spark: SparkSession, root: str) -> DataFrame:
    """Scored foods that get no label, i.e. what the label summary leaves out."""
    p = ExtractPlan(spark, root)
    return summaries.unlabelled_foods(p.summed, p.methods)


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per file and category: rows and the mean, least and greatest Total."""
    return summaries.category_summary(ExtractPlan(spark, root).summed)


def pooled_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per category over the whole corpus: rows and the mean, least and greatest Total."""
    return summaries.category_summary(ExtractPlan(spark, root).summed, per_path=False)


def food_across_files(spark: SparkSession, root: str) -> DataFrame:
    """Per food name across all files: files, rows and the spread of its Total."""
    return summaries.food_across_files(ExtractPlan(spark, root).summed)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted table: rows, header width and the range of each sum."""
    p = ExtractPlan(spark, root)
    return summaries.table_profile(p.summed, p.checks)


TOP_K = 10


def top_foods_by_total(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Per file, the k foods with the highest Total (ties by published position)."""
    rows = ExtractPlan(spark, root).summed
    # Rows with equal totals keep their published order.
    top = scoring.top_by(rows, ["path"], [F.col("Total").desc(), *map(F.col, scoring.SCORED_ORDER)], k)
    return top.select("path", F.col("rank").cast("int").alias("rank"), "row_index", "Food", "Total")


FOOD_TERM = "fried"
GENERAL_SEARCH = 'beef "pan-fried"'


def search_food_names(spark: SparkSession, root: str, term: str = FOOD_TERM) -> DataFrame:
    """Scored foods, across all files, whose name contains ``term`` ignoring case."""
    return search.search_food_names(ExtractPlan(spark, root).summed, term)


def search_all_columns(spark: SparkSession, root: str, query: str = GENERAL_SEARCH) -> DataFrame:
    """Scored rows where every word or quoted phrase occurs in the displayed row."""
    p = ExtractPlan(spark, root)
    return search.search_all_columns(p.scored, p.published_columns, query)
