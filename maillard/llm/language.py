"""Language identification by the nearest of several centroids of each language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillard.llm.samples import labelled_sample

#: Buckets into which character n-grams are hashed.
BUCKETS = 2048


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngram_counts(text: str) -> np.ndarray | None:
    """Hashed counts of the one to three character n-grams of a text's words; None without a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="uint32")
    known = letters()[codes]
    if not known.any():
        return None
    codes = np.where(known, codes, 32)
    inside = np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])  # runs of others count as one space
    codes = np.concatenate([[32], codes[inside], [32]]).astype("uint32")
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA77)
    three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE3D)
    return np.bincount(np.concatenate([one, two, three]) >> np.uint32(21), minlength=BUCKETS)


def ngrams(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([ngram_counts(t) for t in batch], dtype=object)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """Unit centroids with the language and the least accepted cosine of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    least: np.ndarray

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, cosine and whether the text lies too far from every centroid."""
        counts = ngram_counts(text) if len(self.languages) else None
        if counts is None:
            return "und", 0.0, True
        row = np.log1p(counts) * self.idf
        near = self.centroids @ row / max(np.linalg.norm(row), 1e-12)
        best = int(near.argmax())
        return self.languages[best], float(np.clip(near[best], 0, 1)), bool((near < self.least).all())


def cluster(rows: np.ndarray, k: int, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out first centres; returns the centroids and each row's."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(1)
        centres = unit(np.array([rows[own == c].sum(0) if (own == c).any() else centres[c] for c in range(len(centres))]))
    return centres, (rows @ centres.T).argmax(1)


def fit_languages(docs: DataFrame, per_language: int = 500, centroids: int = 4, margin: float = 0.1) -> LanguageModel:
    """Learn from about ``per_language`` documents of each value of lang.

    A centroid accepts a text whose cosine is at most ``margin`` below that of the farthest
    document it was made from.
    """
    chosen = labelled_sample(docs.select("doc_id", "lang", "text").filter(F.col("text").isNotNull()), "lang", per_language)
    sample = chosen.select("lang", F.pandas_udf(ngrams, "array<float>")("text").alias("x")).dropna().sort("lang", F.xxhash64("x")).toPandas()
    if not len(sample):
        return LanguageModel(np.zeros(BUCKETS), np.zeros((0, BUCKETS)), np.array([]), np.zeros(0))
    counts = np.array(sample["x"].tolist())
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1
    rows = unit(np.log1p(counts) * idf)
    found, names, least = [], [], []
    for name in sorted(set(sample["lang"])):
        own = rows[(sample["lang"] == name).to_numpy()]
        centres, nearest = cluster(own, centroids)
        for c, centre in enumerate(centres):
            if (nearest == c).any():
                found.append(centre)
                names.append(name)
                least.append((own[nearest == c] @ centre).min() - margin)
    return LanguageModel(idf, np.array(found), np.array(names, dtype=object), np.array(least))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred (a learned language; "und" for a null text or one without letters), score
    (cosine to the nearest centroid) and rejected (true if the text is too far from all of
    them, and for "und"). Whole texts are read and nothing but texts. Rows are neither merged
    nor dropped; existing columns of these names are replaced."""

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.predict(t or "") for t in batch], columns=["lang_pred", "score", "rejected"])

    found = docs.withColumn("lang_pred", predicted("text"))
    return found.withColumns({"score": F.col("lang_pred.score"), "rejected": F.col("lang_pred.rejected"), "lang_pred": F.col("lang_pred.lang_pred")})
