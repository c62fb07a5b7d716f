"""Row extractions: the current row set and what changed between extractions.

An upstream extractor delivers every row of a file's tables, and delivers a
file again when it is re-extracted. Rows arrive late and sometimes twice.
These operators are order-insensitive: they only compare ``extracted_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maillard.operators.joins import join_by_chunks

ROW_KEY = ["path", "table_index", "row_index"]
EXTRACT_COLUMNS = ["path", "table_index", "row_index", "cells", "extracted_at"]


def latest_extractions(extracts: DataFrame) -> DataFrame:
    """One row per path with its latest ``extracted_at``.

    A partial aggregate: each task reduces its rows to one per path before the
    shuffle, so a file holding a large share of the rows costs one row per task.
    """
    return extracts.groupBy("path").agg(F.max("extracted_at").alias("extracted_at"))


def current_rows(extracts: DataFrame) -> DataFrame:
    """Keep every path's latest extraction only; re-delivered rows count once.

    A very large file is joined in chunks. Equal rows are identical, so a plain
    ``distinct`` removes re-deliveries, within the chunks.
    """
    rows = extracts.select(*EXTRACT_COLUMNS)
    latest = latest_extractions(rows)
    current = join_by_chunks(rows, latest, ["path", "extracted_at"], "left_semi")
    return current.distinct().select(*EXTRACT_COLUMNS)


def extraction_revisions(extracts: DataFrame) -> DataFrame:
    """Rows that changed, appeared or disappeared between a file's last two extractions."""
    rows = extracts.select(*EXTRACT_COLUMNS)
    # Distinct extraction times per path: a handful per file.
    times = rows.select("path", "extracted_at").distinct()
    w = Window.partitionBy("path").orderBy(F.col("extracted_at").desc())
    ranked = times.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 2)
    pairs = (
        ranked.groupBy("path")
        .agg(
            F.max(F.when(F.col("rank") == 1, F.col("extracted_at"))).alias("new_extracted_at"),
            F.max(F.when(F.col("rank") == 2, F.col("extracted_at"))).alias("old_extracted_at"),
        )
        .where(F.col("old_extracted_at").isNotNull())
    )
    # Each row of the two compared extractions, tagged new or old (joins by name).
    tagged = (
        join_by_chunks(rows, pairs, ["path"])
        .where((F.col("extracted_at") == F.col("new_extracted_at")) | (F.col("extracted_at") == F.col("old_extracted_at")))
        .select(
            "path", "table_index", "row_index", "cells",
            (F.col("extracted_at") == F.col("new_extracted_at")).alias("is_new"),
            "old_extracted_at", "new_extracted_at",
        )
        .distinct()
    )
    new = tagged.where("is_new").select(
        *ROW_KEY, F.col("cells").alias("new_cells"), "old_extracted_at", "new_extracted_at"
    )
    old = tagged.where(~F.col("is_new")).select(
        *ROW_KEY, F.col("cells").alias("old_cells"),
        F.col("old_extracted_at").alias("o_old"), F.col("new_extracted_at").alias("o_new"),
    )
    joined = new.join(old, ROW_KEY, "full_outer")
    change = (
        F.when(F.col("old_cells").isNull(), F.lit("added"))
        .when(F.col("new_cells").isNull(), F.lit("removed"))
        .when(~F.col("old_cells").eqNullSafe(F.col("new_cells")), F.lit("changed"))
    )
    return joined.select(
        *ROW_KEY,
        change.alias("change"),
        F.coalesce("old_extracted_at", "o_old").alias("old_extracted_at"),
        F.coalesce("new_extracted_at", "o_new").alias("new_extracted_at"),
        "old_cells",
        "new_cells",
    ).where(F.col("change").isNotNull())
