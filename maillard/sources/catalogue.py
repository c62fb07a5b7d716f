"""The measure catalogue and the label vocabulary as plan-time configuration.

Both are fixed, tiny tables (nine measures, twelve labels). They are read once
on the driver and turned into column expressions, so that no job joins them
against row-level data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillard.functions.labels import DEFAULT_METHODS

# The nine measures in catalogue order, with their crosslinking flags.
DEFAULT_MEASURES = (
    ("CML", False), ("CEL", False), ("GOLD", True), ("G-H1", False), ("MOLD", True),
    ("MG-H2", False), ("MG-H1/3", False), ("Pentosidine", True), ("Argpyrimidine", False),
)

# Header names of the two text columns of a measurement table.
CATEGORY_HEADER = "Food"
NAME_HEADER = "Specification"


def column_name(measure: str) -> str:
    """The output column of a measure: '-' and '/' become '_' (MG-H1/3 -> MG_H1_3)."""
    return measure.replace("-", "_").replace("/", "_")


@dataclass(frozen=True)
class Measures:
    """Measures in catalogue order and the column groups summed over them."""

    names: tuple[str, ...]
    crosslinking: tuple[bool, ...]

    @property
    def columns(self) -> list[str]:
        return [column_name(m) for m in self.names]

    @property
    def required_headers(self) -> list[str]:
        return [CATEGORY_HEADER, NAME_HEADER, *self.names]

    def groups(self) -> dict[str, list[str]]:
        """Sum column -> its measure columns, in catalogue order."""
        cols = self.columns
        return {
            "Total": cols,
            "CrosslinkingSubtotal": [c for c, x in zip(cols, self.crosslinking) if x],
            "NonCrosslinkingSubtotal": [c for c, x in zip(cols, self.crosslinking) if not x],
        }

    @classmethod
    def default(cls) -> "Measures":
        return cls(tuple(m for m, _ in DEFAULT_MEASURES), tuple(x for _, x in DEFAULT_MEASURES))

    @classmethod
    def from_table(cls, catalogue: DataFrame) -> "Measures":
        rows = (
            catalogue.select("measure", "position", "crosslinking")
            .orderBy("position")
            .collect()
        )
        return cls(tuple(r["measure"] for r in rows), tuple(bool(r["crosslinking"]) for r in rows))


# The three sums, each with its percentile and z-score column prefix.
SUM_PREFIXES = {
    "Total": "Total",
    "CrosslinkingSubtotal": "Crosslinking",
    "NonCrosslinkingSubtotal": "NonCrosslinking",
}


def scored_columns(measures: Measures) -> list[str]:
    """The twenty published columns, in published order."""
    cols = ["Category", "Food"]
    for total, prefix in SUM_PREFIXES.items():
        cols += [total, f"{prefix}Percentile", f"{prefix}Zscore"]
    return cols + measures.columns


def published_names(measures: Measures) -> list[str]:
    """The twenty published field names (measures under their catalogue names)."""
    cols = scored_columns(measures)
    return cols[: len(cols) - len(measures.names)] + list(measures.names)


def read_methods(vocab: DataFrame) -> list[str]:
    rows = vocab.select("label", "position").orderBy("position").collect()
    return [r["label"] for r in rows]


def default_methods() -> Sequence[str]:
    return DEFAULT_METHODS


def lit_array(values: Sequence[str]):
    return F.array(*[F.lit(v) for v in values])
