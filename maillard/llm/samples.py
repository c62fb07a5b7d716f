"""Bounded samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_counts(rows: DataFrame, label: str) -> dict:
    """How many rows each label has."""
    return {r[label]: r["count"] for r in rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect()}


def labelled_sample(rows: DataFrame, label: str, size: int, seed: int = 3, counts: dict | None = None) -> DataFrame:
    """About ``size`` rows of each label (all, if there are fewer), chosen by a hash of doc_id.

    The choice doesn't depend on how the rows are dealt over tasks. Rows without a label are left out.
    ``counts`` saves counting the labels again.
    """
    counts = label_counts(rows, label) if counts is None else counts
    if not counts:
        return rows.limit(0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(1 << 53)
    chosen = [(F.col(label) == value) & (draw < size / n) for value, n in counts.items()]
    return rows.filter(reduce(Column.__or__, chosen))
