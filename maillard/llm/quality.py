"""A quality classifier: quadratic discriminant analysis over statistics of whole texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillard.llm.batches import use_small_batches
from maillard.llm.samples import label_counts, labelled_sample

_class = np.zeros((256, 4))
_class[[*range(65, 91)], 0] = 1  # upper case
_class[[*range(48, 58)], 1] = 1  # digits
_class[[ord(c) for c in "#*$%&|<>!~^_=+@\\{}[]"], 2] = 1  # symbols
_class[[ord(c) for c in ".,;:?"], 3] = 1  # punctuation of prose


def text_statistics(text: bytes) -> list[float]:
    """Statistics of a text in UTF-8, on scales that keep shares near 0 and lengths comparable."""
    words, lines = text.split(), [x for x in text.split(b"\n") if x]
    n = len(words)
    if not n:
        return [0.0] * 12
    chars = np.bincount(np.frombuffer(text, "uint8"), minlength=256) @ _class / len(text)
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        np.log1p(n),
        np.log(len(text) / n),
        *np.sqrt(chars),
        np.log((len(counts) + 1) / (n + 1)),
        np.log((pairs + 1) / n),
        np.sqrt(sum(map(eq, words, words[1:])) / n),
        np.sqrt(1 - len(set(lines)) / len(lines)),
        np.sqrt(max(counts.values()) / (n + 10)),
        np.log(n / len(lines)),
    ]


def statistics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([text_statistics(t) for t in batch], dtype=object)


@dataclass
class Gaussian:
    """A class density; ``whiten`` is the inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whiten: np.ndarray
    log_scale: float

    @classmethod
    def fit(cls, rows: np.ndarray, prior: float, shrinkage: float) -> Gaussian:
        """Shrink the covariance towards its diagonal, and the diagonal away from 0."""
        spread = np.cov(rows.T, bias=True)
        own = np.diag(np.diag(spread) + 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * own + 1e-6 * np.eye(len(own)))
        return cls(rows.mean(0), np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum())

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.log_scale - 0.5 * np.square((rows - self.mean) @ self.whiten.T).sum(1)


@dataclass
class QualityModel:
    """Densities of poor and good documents."""

    poor: Gaussian
    good: Gaussian

    def score(self, rows: np.ndarray) -> np.ndarray:
        difference = self.good.log_density(rows) - self.poor.log_density(rows)
        return 1 / (1 + np.exp(-np.clip(difference, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 10_000, shrinkage: float = 0.1) -> QualityModel | None:
    """Fit the two densities on about ``per_class`` labelled documents of each class (labels:
    doc_id and quality, 0 or 1). None if a class has fewer than two. ``per_class`` also bounds the
    ids that are sent to all tasks, so that no text moves. How common each class is comes from all
    labels, as the sample holds equally many of both once they are large."""
    use_small_batches(docs.sparkSession)
    labels = labels.select("doc_id", "quality").filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).distinct()
    counts = label_counts(labels, "quality")
    chosen = labelled_sample(labels, "quality", per_class, counts=counts)
    body = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", body.alias("body")).join(F.broadcast(chosen), "doc_id").select("quality", F.pandas_udf(statistics, "array<double>")("body").alias("x")).toPandas()
    classes = [np.array(rows["x"][rows["quality"] == q].tolist()) for q in (0, 1)]
    if min(map(len, classes)) < 2:
        return None
    return QualityModel(*[Gaussian.fit(x, counts[q] / sum(counts.values()), shrinkage) for q, x in enumerate(classes)])


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.3) -> DataFrame:
    """Add score (0 to 1, the chance of a good document) and predicted (1 from ``threshold`` on).

    Only the text is read; null and empty texts get the score of an empty text. Without a model
    every score is 0.5. Rows are neither merged nor dropped; existing columns of these names are replaced.
    """
    use_small_batches(docs.sparkSession)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = np.array([text_statistics(t) for t in batch]).reshape(len(batch), 12)
            yield pd.Series(model.score(rows) if model else np.full(len(batch), 0.5))

    found = docs.withColumn("score", scored(F.coalesce("text", F.lit("")).cast("binary")))
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
