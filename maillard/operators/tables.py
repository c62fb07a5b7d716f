"""Measurement tables: header matching, validation and typing.

A table is the rows of one ``(path, table_index)``; row 0 is its header. Column
order varies between files, so every cell is found through the position of its
header name. Header facts are computed once per table (one small row per
table) and joined to the data rows on the table key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillard.functions.text import is_measure_text, parse_measure, strip_cell
from maillard.operators.joins import join_by_chunks
from maillard.sources.catalogue import (
    CATEGORY_HEADER,
    NAME_HEADER,
    Measures,
    column_name,
    lit_array,
)

TABLE_KEY = ["path", "table_index"]

# Reasons a measurement table is rejected, in the order they are checked.
REJECT_REASONS = ("no_header", "missing_column", "duplicate_column", "ragged_row", "bad_measure")


def pos_col(name: str) -> str:
    return "pos_" + column_name(name)


def cell_at(pos: Column) -> Column:
    """The cell at a 1-based header position; null when absent (position 0) or short."""
    return F.get(F.col("cells"), pos - F.lit(1))


def header_facts(rows: DataFrame, measures: Measures) -> DataFrame:
    """One row per table that has a header row.

    ``header`` is the stripped names; ``ncols`` the header's cell count;
    ``pos_<name>`` the first 1-based position of each required name (0 if absent);
    ``missing`` the required names absent; ``duplicated`` whether any name repeats.
    """
    required = measures.required_headers
    header = F.transform(F.col("cells"), strip_cell)
    heads = rows.where(F.col("row_index") == 0).select(
        *TABLE_KEY, header.alias("header"), F.size("cells").alias("ncols")
    )
    return heads.select(
        *TABLE_KEY,
        "header",
        "ncols",
        *[F.array_position("header", F.lit(n)).cast("int").alias(pos_col(n)) for n in required],
        F.filter(lit_array(required), lambda n: ~F.array_contains(F.col("header"), n)).alias("missing"),
        (F.size(F.array_distinct("header")) < F.size("header")).alias("duplicated"),
    )


def promote_header(rows: DataFrame, measures: Measures) -> DataFrame:
    """Data rows of every table as named text columns, matched by header name.

    Cells are kept as stored (unstripped); a name absent from the header, or a
    row too short to reach it, gives null.
    """
    facts = header_facts(rows, measures)
    data = rows.where(F.col("row_index") > 0).select(*TABLE_KEY, "row_index", "cells")
    joined = join_by_chunks(data, facts, TABLE_KEY)
    return joined.select(
        *TABLE_KEY,
        "row_index",
        *[
            cell_at(F.col(pos_col(n))).alias(column_name(n))
            for n in measures.required_headers
        ],
    )


def _is_malformed(measure: str) -> Column:
    """The measure's cell is present in this row and is neither a number nor 'nan'."""
    pos = F.col(pos_col(measure))
    present = F.size(F.col("cells")) >= pos
    return present & ~is_measure_text(strip_cell(cell_at(pos)))


def _malformed_count(measures: Measures) -> Column:
    """Malformed measure cells in a data row (plain expressions, code-generated)."""
    total = F.lit(0)
    for m in measures.names:
        total = total + _is_malformed(m).cast("int")
    return total


def _malformed_measures(measures: Measures) -> Column:
    """Per data row: the (measure, raw) pairs whose cell is present but malformed."""
    entries = F.array(
        *[
            F.when(
                _is_malformed(m),
                F.struct(F.lit(m).alias("measure"), F.coalesce(cell_at(F.col(pos_col(m))), F.lit("")).alias("raw")),
            )
            for m in measures.names
        ]
    )
    return F.filter(entries, lambda e: e.isNotNull())


def table_checks(rows: DataFrame, measures: Measures, table_index: int = 0) -> DataFrame:
    """Validate table ``table_index`` of every path; one row per path.

    Columns: path, reason (null when accepted), bad_cells, ncols, has_header.
    Data-row checks are partial aggregates per path, so a very large file is
    reduced inside each task before the shuffle.
    """
    table = rows.where(F.col("table_index") == table_index)
    paths = rows.select("path").distinct()
    facts = header_facts(table, measures)
    data = table.where(F.col("row_index") > 0).select("path", "row_index", "cells")
    per_row = join_by_chunks(data, facts.drop("table_index"), ["path"]).select(
        "path",
        (F.size("cells") != F.col("ncols")).alias("ragged"),
        _malformed_count(measures).alias("bad"),
    )
    per_path = per_row.groupBy("path").agg(
        F.max(F.col("ragged").cast("int")).alias("ragged"),
        F.sum("bad").alias("bad"),
    )
    checked = paths.join(facts.drop("table_index"), "path", "left").join(per_path, "path", "left")
    reason = (
        F.when(F.col("header").isNull(), F.lit("no_header"))
        .when(F.size("missing") > 0, F.lit("missing_column"))
        .when(F.col("duplicated"), F.lit("duplicate_column"))
        .when(F.coalesce(F.col("ragged"), F.lit(0)) > 0, F.lit("ragged_row"))
        .when(F.coalesce(F.col("bad"), F.lit(0)) > 0, F.lit("bad_measure"))
    )
    return checked.select(
        "path",
        reason.alias("reason"),
        F.when(reason == F.lit("bad_measure"), F.col("bad")).otherwise(F.lit(0)).cast("long").alias("bad_cells"),
        "ncols",
        F.col("header").isNotNull().alias("has_header"),
    )


def rejected_tables(checks: DataFrame) -> DataFrame:
    return checks.where(F.col("reason").isNotNull()).select("path", "reason", "bad_cells")


def malformed_cells(rows: DataFrame, measures: Measures, table_index: int = 0) -> DataFrame:
    """Every malformed measure cell of tables whose header passes its checks."""
    table = rows.where(F.col("table_index") == table_index)
    facts = header_facts(table, measures).where(
        (F.size("missing") == 0) & ~F.col("duplicated")
    )
    data = table.where(F.col("row_index") > 0).select("path", "row_index", "cells")
    joined = join_by_chunks(data, facts.drop("table_index"), ["path"])
    bad = joined.select("path", "row_index", F.explode(_malformed_measures(measures)).alias("m"))
    return bad.select("path", "row_index", F.col("m.measure").alias("measure"), F.col("m.raw").alias("raw"))


def header_variants(rows: DataFrame, measures: Measures, table_index: int = 0) -> DataFrame:
    """Distinct header layouts, with the tables using each and what they lack."""
    required = measures.required_headers
    facts = header_facts(rows.where(F.col("table_index") == table_index), measures)
    grouped = facts.groupBy("header").agg(F.countDistinct("path").alias("tables"))
    req = lit_array(required)
    counts_once = F.forall(
        req, lambda n: F.size(F.filter(F.col("header"), lambda h: h == n)) == F.lit(1)
    )
    repeats = F.size(F.array_distinct("header")) < F.size("header")
    return grouped.select(
        "header",
        "tables",
        (counts_once & ~repeats).alias("complete"),
        F.filter(req, lambda n: ~F.array_contains(F.col("header"), n)).alias("missing"),
        F.filter(F.col("header"), lambda h: ~F.array_contains(req, h)).alias("extra"),
    )


def typed_rows(rows: DataFrame, checks: DataFrame, measures: Measures, table_index: int = 0) -> DataFrame:
    """Data rows of accepted tables with stripped text and parsed measures.

    Columns: path, row_index, Category, Food and the measure columns (double,
    'nan' as null).
    """
    table = rows.where(F.col("table_index") == table_index)
    accepted = checks.where(F.col("reason").isNull()).select("path")
    facts = header_facts(table, measures).join(accepted, "path", "left_semi")
    data = table.where(F.col("row_index") > 0).select("path", "row_index", "cells")
    joined = join_by_chunks(data, facts.drop("table_index"), ["path"])
    return joined.select(
        "path",
        "row_index",
        strip_cell(cell_at(F.col(pos_col(CATEGORY_HEADER)))).alias("Category"),
        strip_cell(cell_at(F.col(pos_col(NAME_HEADER)))).alias("Food"),
        *[
            parse_measure(strip_cell(cell_at(F.col(pos_col(m))))).alias(column_name(m))
            for m in measures.names
        ],
    )
