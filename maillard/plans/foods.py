"""Jobs that compare and combine foods over all studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillard.operators import foods
from maillard.plans.extracts import ExtractPlan
from maillard.plans.publish import default_output
from maillard.session import run_folder, written
from maillard.sources import records
from maillard.sources.pages import PageStore


def merged_food_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One reference table of all studies: each food once, scored against all others, and published as JSON."""
    plan = ExtractPlan(spark, root)
    table = written(foods.merged_table(plan.typed, plan.measures), run_folder(spark, "merged-foods"))
    names = ["Food", "Files", *plan.published_names[2:]]
    rendered = records.render_records(table, ["position"], names, ["Food", "Files", *plan.published_columns[2:]])
    document = [F.lit("all studies").alias("path"), F.lit("foods").alias("document")]
    store = PageStore(spark, out or default_output(spark, "food-table", root))
    store.publish(rendered.select(*document, F.col("position").alias("slot"), "record"), spark.range(1).select(*document))
    return table


def cooking_effects(spark: SparkSession, root: str) -> DataFrame:
    """Per cooking method, how the content of a food differs from the same food raw in the same study."""
    plan = ExtractPlan(spark, root)
    return foods.cooking_effects(plan.summed, plan.methods)


def measure_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Measure values far outside their category's spread over all studies, for curators to check."""
    plan = ExtractPlan(spark, root)
    return foods.measure_outliers(plan.typed, plan.measures)
