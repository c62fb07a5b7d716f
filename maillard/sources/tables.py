"""Reading the input tables of a corpus folder.

A corpus folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Corpus:
    """The tables of one corpus folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def row_extracts(self) -> DataFrame:
        return self.table("row_extracts")

    def word_files(self) -> DataFrame:
        return self.table("word_files")

    def late_uploads(self) -> DataFrame:
        return self.table("late_uploads")

    def uploads(self) -> DataFrame:
        """Both upload folders; a path in both is the later upload."""
        late = self.late_uploads()
        earlier = self.word_files().join(late.select("path"), "path", "left_anti")
        return late.unionByName(earlier)

    def measure_catalogue(self) -> DataFrame:
        return self.table("measure_catalogue")

    def method_vocab(self) -> DataFrame:
        return self.table("method_vocab")

    def text_vectors(self) -> DataFrame:
        return self.table("text_vectors")

    def browse_requests(self) -> DataFrame:
        return self.table("browse_requests")
