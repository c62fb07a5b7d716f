"""Computing embeddings in batches and appending them to a vector store.

An encoder is supplied as a factory: it is called once per task (loading a
model there, not on the driver) and returns a function from a list of texts
to an (n, d) array. Texts travel to it in Arrow batches through an iterator
pandas UDF. Only texts without a stored vector are encoded, each once.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maillard.functions.vectors import is_usable
from maillard.sources.commits import CommitLog

Encoder = Callable[[list[str]], np.ndarray]

LETTERS = "abcdefghijklmnopqrstuvwxyz"
HASH_DIMENSION = 64


def letter_counts(text: Column) -> Column:
    """A test encoder in SQL: counts of a..z in the lower-cased text, as floats."""
    low = F.lower(text)
    letters = F.array(*[F.lit(ch) for ch in LETTERS])
    return F.transform(
        letters, lambda ch: (F.length(low) - F.length(F.replace(low, ch, F.lit("")))).cast("float")
    )


def hashed_trigram_encoder(dimension: int = HASH_DIMENSION) -> Encoder:
    """Factory of a small deterministic encoder: signed hashing of character
    trigrams of the lower-cased, space-padded text, scaled to unit length."""

    def encode(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), dimension), dtype=np.float64)
        for row, text in enumerate(texts):
            padded = f"  {(text or '').lower()} "
            for i in range(len(padded) - 2):
                h = zlib.crc32(padded[i:i + 3].encode("utf-8"))
                out[row, h % dimension] += 1.0 if (h >> 16) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        norms[norms == 0] = 1.0
        return out / norms

    return encode


def embed_texts(texts: DataFrame, factory: Callable[[], Encoder]) -> DataFrame:
    """(text, embedding array<float>) for every row of ``texts``, in Arrow batches."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for batch in batches:
            vectors = model(batch.tolist()).astype(np.float32)
            yield pd.Series(list(vectors))

    return texts.select("text", encode(F.col("text")).alias("embedding"))


class VectorStore:
    """Computed vectors by encoder and text, kept under one folder in committed batches.

    A batch counts once it is complete: a job that stops before leaves no vectors behind, and
    the next one encodes its texts. An encoder reads its own batches only.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.log = spark, CommitLog(spark, folder)

    def vectors(self, encoder_id: str) -> DataFrame:
        """(encoder_id, text, embedding) of all texts encoded so far."""
        batches = self.log.state().get(encoder_id, [])
        if not batches:
            return self.spark.createDataFrame([], VECTORS)
        return self.spark.read.schema(VECTORS).parquet(*batches)

    def append(self, encoder_id: str, encoded: DataFrame) -> DataFrame:
        """Add the vectors of new texts (text, embedding) and return them as stored."""
        row = [F.lit(encoder_id).alias("encoder_id"), "text", F.col("embedding").cast("array<float>").alias("embedding")]
        folder = self.log.new_folder()
        encoded.select(*row, F.current_timestamp().alias("stored_at")).write.parquet(folder)
        batch = self.spark.read.schema(VECTORS).parquet(folder)
        if not batch.isEmpty():
            state = self.log.state()
            self.log.commit(state | {encoder_id: [*state.get(encoder_id, []), folder]})
        return batch


VECTORS = "encoder_id string, text string, embedding array<float>"


def append_vectors(
    texts: DataFrame,
    given: DataFrame,
    store: VectorStore,
    encoder_id: str,
    encode: Callable[[DataFrame], DataFrame],
    usable_only: bool = False,
) -> DataFrame:
    """Encode the texts that have no vector for ``encoder_id`` yet, each once, and append them.

    Known vectors are the ``given`` ones and those in ``store``; with ``usable_only`` an
    unusable vector counts as missing. Returns what was appended.
    """
    known = given.select("encoder_id", "text", "embedding").where(F.col("encoder_id") == encoder_id)
    known = known.unionByName(store.vectors(encoder_id))
    if usable_only:
        known = known.where(is_usable(F.col("embedding"), HASH_DIMENSION))
    wanted = texts.select("text").distinct().join(known.select("text"), "text", "left_anti")
    return store.append(encoder_id, encode(wanted))
