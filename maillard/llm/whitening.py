"""Whitening of vectors: projections on the main components, scaled to variance 1."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillard.llm.spectral import eigenvectors
from maillard.session import run_folder, written

COMPONENTS = 16
# Components with a smaller part of the largest variance are rounding noise.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What is known of the different vectors: their number, exact sums, and components by falling variance."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - np.array(self.sums, float) / self.n) @ self.components / np.sqrt(self.variances)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _covariance(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], n: int, size: int) -> np.ndarray:
    """Covariance of ``centred(x)``: a product for each task, added up by entry in Spark."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                c = centred(_matrix(batch["x"]))
                total += c.T @ c
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["entry", "value"])

    entries = vectors.select("x").mapInArrow(products, "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value"))
    found = np.zeros(size * size)
    for row in entries.collect():  # size * size numbers, whatever the number of vectors
        found[row.entry] = row.value
    found = found.reshape(size, size) / n
    return (found + found.T) / 2


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the components of ``x``, an array of whole numbers of one length, from its different values.

    The covariance of all different vectors is summed in Spark around their exact mean; only
    that matrix reaches the driver, where its eigenvectors are found. None if no vector varies.
    """
    different = written(vectors.select("x").distinct(), run_folder(vectors.sparkSession, "vectors"))
    sums = different.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).collect()
    if not sums:
        return None
    n, s = sums[0].n, [int(r.s) for r in sorted(sums, key=lambda r: r.pos)]
    mean = np.array(s, float) / n
    covariance = _covariance(different, lambda x: x - mean, n, len(s))
    values, columns = eigenvectors(covariance)
    real = values[:components] > LEAST_VARIANCE * max(values[0], 1e-300)
    if not real.any():
        return None
    k = int(real.sum())
    found = Whitening(n, s, values[:k], columns[:, :k], values[:k] / np.trace(covariance))
    error = np.abs(_covariance(different, found.whiten, n, k) - np.eye(k)).max()
    return Whitening(n, s, found.variances, found.components, found.explained, float(error))


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component, from (vec_id, x) with arrays of whole numbers.

    ``deviation`` is the squared distance from the mean times n squared, exact; null if it
    passes 64 bits. Null vectors, vectors with a null entry and empty ones give no rows, nor
    do vectors whose length isn't the most common one (of equally common ones, the greatest).
    Equal vectors count once for the fit, and each gets its rows. Without two different
    vectors the result is empty; there are fewer components if the vectors vary in fewer directions.
    """
    whole = vectors.select("vec_id", "x").where("x is not null and size(x) > 0 and not exists(x, e -> e is null)")
    lengths = whole.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), F.desc("length")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    whole = whole.where(F.size("x") == lengths.length)
    fit = fit_whitening(whole, components)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    k = len(fit.variances)

    def deviations(x: np.ndarray) -> list[int | None]:
        largest = fit.n * float(np.abs(x - np.array(fit.sums, float) / fit.n).max()) + 1
        small = largest**2 * x.shape[1] < 2**62 and fit.n * float(np.abs(x).max()) < 2**62
        if small:
            return ((fit.n * x - np.array(fit.sums)) ** 2).sum(axis=1).tolist()
        exact = ((fit.n * x.astype(object) - np.array(fit.sums, dtype=object)) ** 2).sum(axis=1)
        return [d if d < 2**63 else None for d in exact]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["x"])
            each = lambda values, kind: pa.array(np.repeat(np.array(values, dtype=object), k).tolist(), kind)
            rows = len(x)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, fit.n)),
                each(deviations(x), pa.int64()), pa.array(fit.whiten(x).ravel()),
                pa.array(np.tile(fit.explained, rows)), pa.array(np.full(rows * k, fit.identity_error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(project, WHITENED)
