"""Foods compared and combined over studies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillard.functions.labels import suffix_label
from maillard.operators.ranges import column_medians, medians, running_total
from maillard.operators.scoring import add_group_sums, attach_percentiles
from maillard.session import run_folder, written
from maillard.sources.catalogue import SUM_PREFIXES, Measures, scored_columns


def combined_measures(typed: DataFrame, measures: Measures) -> DataFrame:
    """Each food once: Food, Files and the measures combined over files.

    Within a file a food's values give one median, and the files' medians give the food's,
    so every file weighs the same however often it lists the food.
    """
    named = typed.where("Food != ''").select("path", "Food", *measures.columns)
    by_file = written(column_medians(named, ["path", "Food"], measures.columns), run_folder(typed.sparkSession, "file-medians"))
    files = by_file.groupBy("Food").agg(F.count("*").alias("Files"))
    return files.join(column_medians(by_file, ["Food"], measures.columns), "Food")


def merged_table(typed: DataFrame, measures: Measures) -> DataFrame:
    """The combined foods scored against each other and numbered by name.

    They are written first, as scoring reads them several times.
    """
    foods = written(combined_measures(typed, measures), run_folder(typed.sparkSession, "combined-foods"))
    summed = add_group_sums(foods, measures)
    scored = attach_percentiles(summed, ["Food"], [], dict(SUM_PREFIXES))
    numbered = running_total(scored.withColumn("table", F.lit(0)), ["table"], ["Food"], F.lit(1), "before")
    return numbered.select("Food", (F.col("before") + 1).cast("int").alias("position"), "Files", *scored_columns(measures)[2:])


def cooking_effects(summed: DataFrame, methods: Sequence[str], reference: str = "raw") -> DataFrame:
    """How each cooking method changes a food's Total against the same food ``reference`` in the same file.

    One aggregation per file and food gives the mean Total of every method side by side.
    """
    label = suffix_label(F.col("Food"), methods)
    labelled = summed.select("path", "Food", "Total", label.alias("label")).where("label is not null")
    # The label stands at the end of the name as ' (label)'.
    food = F.expr("left(Food, length(Food) - length(label) - 3)")
    means = labelled.groupBy("path", food.alias("food")).agg(
        *[F.avg(F.when(F.col("label") == m, F.col("Total"))).alias(f"mean {m}") for m in methods]
    )
    others = [F.struct(F.lit(m).alias("CookingMethod"), F.col(f"mean {m}").alias("cooked")) for m in methods if m != reference]
    raw = F.col(f"mean {reference}")
    pairs = means.where(raw > 0).select(raw.alias("raw"), F.explode(F.array(*others)).alias("other")).select("raw", "other.*").where("cooked is not null")
    figures = pairs.groupBy("CookingMethod").agg(
        F.count("*").alias("Pairs"), F.avg("raw").alias("AvgRawTotal"), F.avg("cooked").alias("AvgCookedTotal")
    )
    ratios = pairs.select("CookingMethod", (F.col("cooked") / F.col("raw")).alias("ratio"))
    return figures.join(medians(ratios, ["CookingMethod"], "ratio", "MedianRatio"), "CookingMethod")


def measure_outliers(typed: DataFrame, measures: Measures, limit: float = 3.0) -> DataFrame:
    """Measure values more than ``limit`` sample deviations from their category's mean over all files.

    The figures of all measures come from one aggregation per category, which Spark starts
    before the shuffle, so a very common category is no burden for one task.
    """
    figures = [f(F.col(c)).alias(f"{k} {c}") for c in measures.columns for k, f in (("mean", F.avg), ("sd", F.stddev_samp))]
    spread = typed.groupBy("Category").agg(*figures)
    cells = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(c).alias("value"), F.try_divide(F.col(c) - F.col(f"mean {c}"), F.col(f"sd {c}")).alias("zscore"))
        for m, c in zip(measures.names, measures.columns)
    ])
    far = F.filter(cells, lambda x: F.abs(x["zscore"]) > limit)
    found = typed.join(spread, "Category").select("path", "row_index", "Category", "Food", F.explode(far).alias("far"))
    return found.select("path", "row_index", "far.measure", "Category", "Food", "far.value", "far.zscore")
