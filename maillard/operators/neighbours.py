"""Nearest food names and clusters of food names by embedding.

Vectors are cut into cells around k-means centres (Spark ML). A text is first
compared with the members of its few nearest cells only. For the exact answer,
a second pass visits every other cell that could still hold a nearer text: by
the triangle inequality a member x of cell j is at least
``|q - c_j| - radius_j`` from q (unit vectors, Euclidean), so cells whose bound
exceeds q's current k-th distance are skipped. No job forms all pairs.

There are as many centres as the square root of the number of texts; they travel inside the plan as a
literal, and the per-cell radii likewise. Distances are computed in blocks of
at most BLOCK x BLOCK vectors with one numpy matrix product per block, inside
``applyInPandas`` groups keyed by (cell, member chunk, query chunk).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillard.functions.vectors import normalized
from maillard.operators.scoring import top_by

# The approximate search visits as many cells as hold this share of the true neighbours of a sample of texts.
SAMPLE_RECALL, SAMPLE_TEXTS = 0.95, 256
# Slack on the pruning bound, far above double rounding of unit-vector distances.
BOUND_SLACK = 1e-6
# Rows a side of one distance block (a BLOCK x BLOCK matrix product in one task).
BLOCK = 512


def unit_vectors(usable: DataFrame) -> DataFrame:
    """(text, embedding, u): u is the unit-length vector in double."""
    return usable.select("text", "embedding", normalized(F.col("embedding")).alias("u"))


def _squared(u: Column, c: Column) -> Column:
    return F.aggregate(F.zip_with(u, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)


def centre_distances(u: Column, centres: list[list[float]]) -> Column:
    """Squared Euclidean distance from ``u`` to every centre, as an array."""
    lit_centres = F.lit(centres)
    return F.transform(lit_centres, lambda c: _squared(u, c))


def nearest_centre(dists: Column) -> Column:
    return (F.array_position(dists, F.array_min(dists)) - F.lit(1)).cast("int")


def fit_centres(vecs: DataFrame, k: int, seed: int = 7, max_iter: int = 20) -> list[list[float]]:
    """k-means centres of the unit vectors (Spark ML, Euclidean); one centre is the mean."""
    if k <= 1:
        dim = len(vecs.select("u").first()["u"])
        mean = vecs.agg(F.array(*[F.avg(F.col("u")[i]) for i in range(dim)]).alias("c")).first()["c"]
        return [list(map(float, mean))]
    data = vecs.select(array_to_vector(F.col("u")).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, distanceMeasure="euclidean").fit(data)
    return [list(map(float, c)) for c in model.clusterCenters()]


def _mean_centres(vecs: DataFrame, centres: list[list[float]]) -> dict[int, list[float]]:
    """Mean of the vectors nearest to each centre; each task sums its own vectors first."""
    fixed = np.array(centres)
    k, dim = fixed.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((k, dim)), np.zeros(k)
        for batch in batches:
            if len(batch):
                u = np.stack(batch["u"].to_numpy())
                own = np.square(u[:, None] - fixed).sum(2).argmin(1)
                np.add.at(total, own, u)
                n += np.bincount(own, minlength=k)
        yield pd.DataFrame({"cluster": range(k), "n": n, "total": list(total)})

    parts = vecs.select("u").mapInPandas(sums, "cluster int, n double, total array<double>").where("n > 0")
    means = parts.groupBy("cluster").agg(
        F.array(*[F.sum(F.col("total")[i]) / F.sum("n") for i in range(dim)]).alias("centre")
    )
    return {r["cluster"]: list(r["centre"]) for r in means.collect()}


def lloyd_fixed_point(vecs: DataFrame, centres: list[list[float]]) -> tuple[DataFrame, list[list[float]]]:
    """Iterate assignment and mean until the centres stop moving.

    No move raises the sum of squared distances, so the loop ends. An emptied
    cluster is reseeded with the vector farthest from its centre, so every
    cluster keeps at least one member when there are enough vectors.
    """
    k, moved = len(centres), 1.0
    while moved >= 1e-12:
        means = _mean_centres(vecs, centres)
        if len(means) < k:
            far = (
                vecs.withColumn("_own", F.array_min(centre_distances(F.col("u"), centres)))
                .orderBy(F.col("_own").desc(), F.col("text"))
                .select("u")
                .limit(k - len(means))
                .collect()
            )
            empties = [j for j in range(k) if j not in means]
            means |= {j: list(row["u"]) for j, row in zip(empties, far)}
        new = [means[j] for j in range(k)]
        moved = max(abs(a - b) for c0, c1 in zip(centres, new) for a, b in zip(c0, c1))
        centres = new
    final = vecs.withColumn("_d", centre_distances(F.col("u"), centres)).withColumn(
        "cluster", nearest_centre(F.col("_d"))
    )
    return final, centres


def clusters(vecs: DataFrame, k: int, seed: int = 7) -> DataFrame:
    """(text, cluster, distance): each text with its nearest centre, at a fixed point."""
    vecs = vecs.checkpoint()
    n = vecs.count()
    if n == 0:
        return vecs.select("text", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    k_eff = min(k, n)
    # Spark ML gets close; the loop below finishes the last moves and confirms
    # the fixed point on the exact means.
    centres = fit_centres(vecs, k_eff, seed, max_iter=20)
    final, _ = lloyd_fixed_point(vecs, centres)
    return final.select(
        "text", "cluster", F.element_at("_d", F.col("cluster") + 1).alias("distance")
    )


def _cells(vecs: DataFrame, n: int, seed: int) -> tuple[DataFrame, list[list[float]], list[float]]:
    c = max(1, math.isqrt(n))
    centres = fit_centres(vecs, c, seed, max_iter=10)
    placed = vecs.withColumn("_d", centre_distances(F.col("u"), centres)).withColumn(
        "cell", nearest_centre(F.col("_d"))
    )
    radii_rows = (
        placed.groupBy("cell")
        .agg(F.max(F.sqrt(F.element_at("_d", F.col("cell") + 1))).alias("r"))
        .limit(len(centres))
        .collect()
    )
    radii = [0.0] * len(centres)
    for r in radii_rows:
        radii[r["cell"]] = float(r["r"])
    return placed, centres, radii


def _chunk_counts(placed: DataFrame, visits: DataFrame, cells: int) -> tuple[list[int], list[int]]:
    """Member and query chunks per cell, so that no block exceeds BLOCK rows a side.

    One small aggregate per cell is read on the driver.
    """
    members = {r["cell"]: r["n"] for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    queries = {r["cell"]: r["n"] for r in visits.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    m = [max(1, -(-members.get(c, 0) // BLOCK)) for c in range(cells)]
    q = [max(1, -(-queries.get(c, 0) // BLOCK)) for c in range(cells)]
    return m, q


def _block_schema() -> str:
    return "text string, neighbour string, distance double"


def _block_nearest(k: int):
    """Per block: exact distances of every query to every member, keep k per query."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["role"] == 0]
        m = pdf[pdf["role"] == 1].sort_values("text", kind="stable")
        if q.empty or m.empty:
            # Typed empty columns: untyped empty lists do not convert to Arrow.
            return pd.DataFrame({
                "text": pd.Series([], dtype=object),
                "neighbour": pd.Series([], dtype=object),
                "distance": pd.Series([], dtype="float64"),
            })
        qv = np.stack(q["u"].to_numpy())
        mv = np.stack(m["u"].to_numpy())
        # Products of equal vectors can differ in their last bits with their place in a block.
        dist = np.round(1.0 - qv @ mv.T, 12)
        names = m["text"].to_numpy()
        qnames = q["text"].to_numpy()
        dist[qnames[:, None] == names[None, :]] = np.inf
        take = min(k, len(names))
        # Stable sort over members already in text order: ties go to the smaller text.
        order = np.argsort(dist, axis=1, kind="stable")[:, :take]
        rows = np.repeat(np.arange(len(qnames)), take)
        cols = order.reshape(-1)
        d = dist[rows, cols]
        keep = np.isfinite(d)
        return pd.DataFrame({"text": qnames[rows][keep], "neighbour": names[cols][keep], "distance": d[keep]})

    return run


def _pairs_top_k(visits: DataFrame, placed: DataFrame, cells: int, k: int) -> DataFrame:
    """For every (text, cell) visit, the k nearest members of that cell.

    Visits and members meet in blocks of at most BLOCK x BLOCK rows, keyed by
    (cell, member chunk, query chunk); each block is one numpy matrix product.
    """
    m_chunks, q_chunks = _chunk_counts(placed, visits, cells)
    mc, qc = F.lit(m_chunks), F.lit(q_chunks)
    cell1 = F.col("cell") + F.lit(1)
    members = placed.select("cell", "text", "u").select(
        "cell", "text", "u",
        F.pmod(F.xxhash64("text"), F.element_at(mc, cell1)).alias("mchunk"),
        F.explode(F.sequence(F.lit(0), F.element_at(qc, cell1) - 1)).alias("qchunk"),
        F.lit(1).alias("role"),
    )
    queries = visits.select("cell", "text", "u").select(
        "cell", "text", "u",
        F.explode(F.sequence(F.lit(0), F.element_at(mc, cell1) - 1)).alias("mchunk"),
        F.pmod(F.xxhash64("text"), F.element_at(qc, cell1)).alias("qchunk"),
        F.lit(0).alias("role"),
    )
    blocks = members.unionByName(queries).groupBy("cell", "mchunk", "qchunk")
    return blocks.applyInPandas(_block_nearest(k), _block_schema())


def _probes_for(placed: DataFrame, cells: int, k: int) -> int:
    """How many of its nearest cells a text must visit to meet most of its true neighbours.

    A sample of texts is compared with all others; the answer is the number of
    cells that holds SAMPLE_RECALL of their neighbours.
    """
    order = F.transform(F.array_sort(F.transform("_d", lambda d, i: F.struct(d, i.alias("i")))), lambda x: x["i"])
    asked = placed.orderBy(F.xxhash64("text"), "text").limit(SAMPLE_TEXTS).select("text", "u", order.alias("order")).checkpoint()
    visits = asked.select("text", "u", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"))
    best = top_by(_pairs_top_k(visits, placed, cells, k), ["text"], [F.col("distance"), F.col("neighbour")], k)
    found = best.join(placed.select(F.col("text").alias("neighbour"), "cell"), "neighbour").join(asked.select("text", "order"), "text")
    needed = found.agg(F.percentile(F.array_position("order", F.col("cell")), SAMPLE_RECALL)).first()[0]
    return math.ceil(needed or 1)


def nearest(vecs: DataFrame, k: int, exact: bool = True, seed: int = 7) -> DataFrame:
    """(text, rank, neighbour, distance): the k nearest other texts of every text.

    ``exact=False`` compares each text with its nearest cells only, as many as
    a sample of texts needs, and falls back to the exact search for texts that
    found fewer than k.
    """
    n = vecs.count()
    if n == 0:
        return vecs.select("text", F.lit(0).alias("rank"), F.col("text").alias("neighbour"), F.lit(0.0).alias("distance"))
    placed, centres, radii = _cells(vecs, n, seed)
    placed = placed.checkpoint()
    cells = len(centres)
    probes = min(3, cells) if exact else _probes_for(placed, cells, k)
    order = F.transform(F.col("_d"), lambda d, i: F.struct(d.alias("d"), i.alias("i")))
    first = placed.select(
        "text", "u", F.explode(F.slice(F.array_sort(order), 1, probes)).alias("p"),
    ).select("text", "u", F.col("p.i").cast("int").alias("cell"))
    found = _pairs_top_k(first, placed, cells, k)
    best = top_by(found, ["text"], [F.col("distance"), F.col("neighbour")], k).checkpoint()
    want = min(k, n - 1)
    if not exact:
        full = best.groupBy("text").agg(F.count(F.lit(1)).alias("m")).where(F.col("m") >= want)
        complete = best.join(full.select("text"), "text", "left_semi")
        missing = placed.join(full.select("text"), "text", "left_anti")
        rest = _exact_rest(missing, placed, centres, radii, k, probes, first_pairs=None)
        out = complete.unionByName(rest)
        return out.select("text", F.col("rank").cast("int").alias("rank"), "neighbour", "distance")
    kth = best.groupBy("text").agg(F.count(F.lit(1)).alias("m"), F.max("distance").alias("dk"))
    rest = _exact_rest(placed.join(kth, "text", "left"), placed, centres, radii, k, probes, first_pairs=best)
    return rest.select("text", F.col("rank").cast("int").alias("rank"), "neighbour", "distance")


def _exact_rest(queries: DataFrame, placed: DataFrame, centres, radii, k: int, probes: int,
                first_pairs: DataFrame | None) -> DataFrame:
    """Second pass: visit every unprobed cell whose bound does not rule it out."""
    c = len(centres)
    lit_radii = F.lit(radii)
    if "dk" in queries.columns:
        # Unit vectors: cosine distance d equals half the squared Euclidean distance.
        reach = F.when(F.col("m") >= F.lit(k), F.sqrt(F.lit(2.0) * F.greatest(F.col("dk"), F.lit(0.0))))
    else:
        reach = F.lit(None).cast("double")
    order = F.transform(F.col("_d"), lambda d, i: F.struct(d.alias("d"), i.alias("i")))
    probed = F.transform(F.slice(F.array_sort(order), 1, probes), lambda s: s["i"])
    skip_probed = first_pairs is not None
    cells = F.filter(
        F.sequence(F.lit(0), F.lit(c - 1)),
        lambda j: (
            (~F.array_contains(F.col("_probed"), j) if skip_probed else F.lit(True))
            & (
                F.col("_reach").isNull()
                | (F.sqrt(F.element_at(F.col("_d"), j + 1)) - F.element_at(lit_radii, j + 1)
                   <= F.col("_reach") + F.lit(BOUND_SLACK))
            )
        ),
    )
    visits = (
        queries.withColumn("_reach", reach)
        .withColumn("_probed", probed)
        .select("text", "u", F.explode(cells).alias("cell"))
    )
    found = _pairs_top_k(visits, placed, c, k)
    if first_pairs is not None:
        found = found.unionByName(first_pairs.select("text", "neighbour", "distance"))
    return top_by(found, ["text"], [F.col("distance"), F.col("neighbour")], k)
