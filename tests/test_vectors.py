"""Similarity: the hand-computed anchor case, strict failures, and neighbours and
clusters checked against brute force on vectors built here."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from maillard.operators import neighbours as nb
from maillard.operators import similarity as sim

T0 = dt.datetime(2025, 4, 1)
STORE = "encoder_id string, text string, embedding array<float>, stored_at timestamp"


def pad(v):
    return [float(x) for x in v] + [0.0] * (64 - len(v))


def store(spark, vectors: dict[str, list[float]], encoder="e"):
    rows = [(encoder, t, pad(v), T0) for t, v in vectors.items()]
    return spark.createDataFrame(rows, STORE)


def texts(spark, names):
    return spark.createDataFrame([(n,) for n in names], "text string")


def test_hand_computed_centrality(spark):
    usable = sim.usable_vectors(store(spark, {"Food": [1, 0], "a": [4, 3], "b": [3, 4], "c": [0, 1]}))
    got = {r["text"]: r for r in sim.centrality(texts(spark, ["a", "b", "c", "none"]), usable, "e").collect()}
    assert round(got["a"]["distance"], 9) == 0.2 and round(got["a"]["centrality"], 9) == 80
    assert round(got["b"]["centrality"], 9) == 60 and round(got["c"]["centrality"], 9) == 0
    assert got["none"]["distance"] is None and got["none"]["centrality"] is None
    scaled = {r["text"]: r["centrality"] for r in
              sim.centrality(texts(spark, ["a", "b", "c"]), usable, "e", strict=True, scale=True).collect()}
    assert [round(scaled[k], 9) for k in "abc"] == [100, 75, 0]


def test_strict_check_fails_on_negative_similarity(spark):
    usable = sim.usable_vectors(store(spark, {"Food": [1, 0], "a": [4, 3], "neg": [-1, 0]}))
    with pytest.raises(PySparkException):
        sim.centrality(texts(spark, ["a", "neg"]), usable, "e").collect()
    ok = sim.centrality(texts(spark, ["a", "neg"]), usable, "e", strict=False, scale=True).collect()
    assert {r["text"]: round(r["centrality"], 9) for r in ok} == {"a": 100, "neg": 0}


def test_missing_anchor_fails(spark):
    usable = sim.usable_vectors(store(spark, {"a": [4, 3]}))
    with pytest.raises(PySparkException):
        sim.centrality(texts(spark, ["a"]), usable, "e").collect()


def test_repeated_texts_keep_their_scores(spark):
    usable = sim.usable_vectors(store(spark, {"Food": [1, 0], "a": [4, 3], "b": [3, 4]}))
    once = {r["text"]: r["centrality"] for r in sim.centrality(texts(spark, ["a", "b"]), usable, "e").collect()}
    names = texts(spark, ["a", "a", "b"]).distinct()
    twice = {r["text"]: r["centrality"] for r in sim.centrality(names, usable, "e").collect()}
    assert once == twice


def test_invalid_vector_reasons(spark):
    rows = [("e", "null", None, T0), ("e", "short", [1.0] * 63, T0), ("e", "zero", [0.0] * 64, T0),
            ("e", "nan", [float("nan")] + [1.0] * 63, T0), ("e", "ok", [1.0] * 64, T0)]
    cur = sim.current_vectors(spark.createDataFrame(rows, STORE))
    got = {r["text"]: (r["reason"], r["length"]) for r in sim.invalid_vectors(cur).collect()}
    assert got == {"null": ("null", None), "short": ("dimension", 63), "zero": ("zero", 64), "nan": ("element", 64)}


def random_vectors(n, seed=5):
    rnd = random.Random(seed)
    centres = [[rnd.random() for _ in range(64)] for _ in range(6)]
    out = {}
    for i in range(n):
        c = centres[i % 6]
        out[f"t{i:04d}"] = [max(0.0, x + rnd.gauss(0, 0.15)) for x in c]
    out["t_dup"] = out["t0000"]
    return out


def brute_force(vectors, k):
    def dist(a, b):
        dot = sum(x * y for x, y in zip(a, b))
        return 1 - dot / (math.sqrt(sum(x * x for x in a)) * math.sqrt(sum(y * y for y in b)))

    f32 = {t: [float(np.float32(x)) for x in pad(v)] for t, v in vectors.items()}
    out = {}
    for t, v in f32.items():
        ds = sorted((dist(v, w), u) for u, w in f32.items() if u != t)
        out[t] = ds[:k]
    return out


def unit(spark, vectors):
    usable = sim.usable_vectors(store(spark, vectors)).select("text", "embedding")
    return nb.unit_vectors(usable).checkpoint()


def test_exact_neighbours_match_brute_force(spark):
    vectors = random_vectors(300)
    got = nb.nearest(unit(spark, vectors), 5, exact=True).collect()
    want = brute_force(vectors, 5)
    by_text = {}
    for r in got:
        by_text.setdefault(r["text"], []).append((r["rank"], r["neighbour"], r["distance"]))
    assert set(by_text) == set(want)
    for t, rows in by_text.items():
        rows.sort()
        assert [n for _, n, _ in rows] == [u for _, u in want[t]], t
        assert all(abs(d - w) < 1e-9 for (_, _, d), (w, _) in zip(rows, want[t]))
    assert by_text["t_dup"][0][1] == "t0000" and by_text["t_dup"][0][2] < 1e-12


def test_approximate_neighbours_recall(spark):
    vectors = random_vectors(300, seed=9)
    got = nb.nearest(unit(spark, vectors), 5, exact=False).collect()
    want = brute_force(vectors, 5)
    counts = {}
    for r in got:
        counts[r["text"]] = counts.get(r["text"], 0) + 1
    assert all(c == 5 for c in counts.values()) and len(counts) == len(want)
    found = 0
    for r in got:
        kth = want[r["text"]][-1][0]
        found += r["neighbour"] in {u for _, u in want[r["text"]]} or r["distance"] <= kth + 1e-12
    assert found / (5 * len(want)) >= 0.9


def test_clusters_are_a_fixed_point(spark):
    vectors = random_vectors(200, seed=2)
    vecs = unit(spark, vectors)
    out = nb.clusters(vecs, 8).join(vecs.select("text", "u"), "text").collect()
    groups = {}
    for r in out:
        groups.setdefault(r["cluster"], []).append(r["u"])
    assert sorted(groups) == list(range(8))
    centres = {c: [sum(col) / len(us) for col in zip(*us)] for c, us in groups.items()}
    for r in out:
        own = sum((a - b) ** 2 for a, b in zip(r["u"], centres[r["cluster"]]))
        assert abs(own - r["distance"]) < 1e-9
        best = min(sum((a - b) ** 2 for a, b in zip(r["u"], c)) for c in centres.values())
        assert own <= best + 1e-9


def test_letter_counts_encoder(spark):
    from maillard.operators.embedding import letter_counts

    r = spark.createDataFrame([("Abc, aé!",)], "t string").select(letter_counts(F.col("t")).alias("v")).first()
    assert r["v"][:3] == [2.0, 1.0, 1.0] and sum(r["v"]) == 4.0


def test_approximate_neighbours_recall_with_many_cells(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2700, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    names = [f"t{k:04d}" for k in range(len(vectors))]
    vecs = spark.createDataFrame([(n, v.tolist()) for n, v in zip(names, vectors)], "text string, u array<double>")
    distance = 1 - vectors @ vectors.T
    np.fill_diagonal(distance, np.inf)
    best = np.argsort(distance, axis=1)[:, :5]
    want = {(names[k], names[j]) for k, row in enumerate(best) for j in row}
    got = {(r["text"], r["neighbour"]) for r in nb.nearest(vecs, 5, exact=False).collect()}
    assert len(got) == len(want) and len(got & want) / len(want) >= 0.9
