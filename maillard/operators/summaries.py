"""Summaries of scored rows: by cooking-method label, by category, by food.

All are hash aggregates with partial (map-side) aggregation, so a file holding
many rows is reduced inside each task before the shuffle. Numbering of the
summary rows happens on the summary, which has at most one row per label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maillard.functions.labels import suffix_label


def label_rows(scored: DataFrame, methods: Sequence[str]) -> DataFrame:
    """path, row_index, Food, CookingMethod (default rule) and qualified."""
    return scored.select(
        "path",
        "row_index",
        "Food",
        suffix_label(F.col("Food"), methods).alias("CookingMethod"),
        suffix_label(F.col("Food"), methods, qualified=True).alias("qualified"),
    )


def summary_by_label(
    scored: DataFrame, methods: Sequence[str], qualified: bool = False, per_path: bool = True
) -> DataFrame:
    """Count and mean sums per cooking method, per file or over the whole corpus."""
    label = suffix_label(F.col("Food"), methods, qualified=qualified)
    group = ["path"] if per_path else []
    labelled = scored.select(*group, label.alias("CookingMethod"), "Total",
                             "CrosslinkingSubtotal", "NonCrosslinkingSubtotal").where(
        F.col("CookingMethod").isNotNull()
    )
    summary = labelled.groupBy(*group, "CookingMethod").agg(
        F.count(F.lit(1)).alias("Count"),
        F.avg("Total").alias("AvgTotal"),
        F.avg("CrosslinkingSubtotal").alias("AvgCrosslinkingSubtotal"),
        F.avg("NonCrosslinkingSubtotal").alias("AvgNonCrosslinkingSubtotal"),
    )
    # At most one row per vocabulary entry per group: a bounded window.
    w = Window.partitionBy(*group).orderBy(F.lower("CookingMethod"), "CookingMethod")
    return summary.select(
        *group,
        "CookingMethod",
        F.row_number().over(w).cast("int").alias("position"),
        "Count",
        "AvgTotal",
        "AvgCrosslinkingSubtotal",
        "AvgNonCrosslinkingSubtotal",
    )


def unlabelled_foods(scored: DataFrame, methods: Sequence[str]) -> DataFrame:
    return scored.where(suffix_label(F.col("Food"), methods).isNull()).select("path", "row_index", "Food")


def category_summary(scored: DataFrame, per_path: bool = True) -> DataFrame:
    """Rows and the mean, least and greatest Total per category (per file, or corpus-wide)."""
    group = ["path", "Category"] if per_path else ["Category"]
    return scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("Count"),
        F.avg("Total").alias("AvgTotal"),
        F.min("Total").alias("MinTotal"),
        F.max("Total").alias("MaxTotal"),
    )


def food_across_files(scored: DataFrame) -> DataFrame:
    """Per food name: files holding it, rows, and how its Total varies.

    Distinct files are counted in two aggregation steps (food, path) then food,
    both partial, instead of a distinct count that keeps every path in memory.
    """
    per_file = (
        scored.where(F.col("Food").isNotNull())
        .groupBy("Food", "path")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("Total").alias("sum_total"),
            F.min("Total").alias("min_total"),
            F.max("Total").alias("max_total"),
        )
    )
    out = per_file.groupBy("Food").agg(
        F.count(F.lit(1)).alias("Files"),
        F.sum("rows").alias("Rows"),
        (F.sum("sum_total") / F.sum("rows")).alias("AvgTotal"),
        F.min("min_total").alias("MinTotal"),
        F.max("max_total").alias("MaxTotal"),
    )
    return out.withColumn("SpreadTotal", F.col("MaxTotal") - F.col("MinTotal"))


def table_profile(scored: DataFrame, checks: DataFrame) -> DataFrame:
    """Rows, header width and the range of each sum, per accepted table."""
    ranges = scored.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("Total").alias("min_total"),
        F.max("Total").alias("max_total"),
        F.min("CrosslinkingSubtotal").alias("min_crosslinking"),
        F.max("CrosslinkingSubtotal").alias("max_crosslinking"),
        F.min("NonCrosslinkingSubtotal").alias("min_noncrosslinking"),
        F.max("NonCrosslinkingSubtotal").alias("max_noncrosslinking"),
    )
    accepted = checks.where(F.col("reason").isNull()).select("path", F.col("ncols").cast("int").alias("columns"))
    out = accepted.join(ranges, "path", "left")
    return out.select(
        "path",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "columns",
        "min_total", "max_total", "min_crosslinking", "max_crosslinking",
        "min_noncrosslinking", "max_noncrosslinking",
    )
