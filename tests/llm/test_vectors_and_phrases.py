"""Whitening, collocations and deep encodings against plain versions, over rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from maillard.llm import phrase_trie, secret_scan
from maillard.llm.collocations import collocations
from maillard.llm.spectral import eigenvectors
from maillard.llm.whitening import whiten

SECRET = "password=abcdef123456ghi"  # made up for the test


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_eigenvectors_of_any_symmetric_matrix(size):
    random = np.random.default_rng(size)
    turn, _ = np.linalg.qr(random.normal(size=(size, size)))
    for values in (random.uniform(0, 9, size), np.repeat(2.0, size), np.arange(size) // 3 * 1.0):
        matrix = turn * values @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = eigenvectors(matrix)
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11)


def test_whitening_equals_a_plain_one(spark):
    random = np.random.default_rng(7)
    x = (random.normal(size=(60, 6)) * [9, 7, 5, 3, 2, 1] * 50).astype(int)
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(90, rows[0][1]), (None, rows[1][1]), (91, None), (92, []), (93, [1, None, 3, 4, 5, 6]), (94, [1, 2])]
    got = whiten(spark.createDataFrame(rows + odd, "vec_id long, x array<long>"), 4).toPandas()
    n, sums = 60, x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    table = got[got.vec_id < 60].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(table * np.sign((table * want).sum(axis=0)), want, atol=1e-9)
    assert set(got.n) == {n} and len(got) == 4 * 62 and got.vec_id.isna().sum() == 4
    assert got[got.component == 1].deviation[:60].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert got.identity_error.max() < 1e-10 and np.isclose(got.explained.max(), values[-1] / values.sum())


def test_whitening_without_variance(spark):
    for rows in ([], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])]):
        assert whiten(spark.createDataFrame(rows, "vec_id long, x array<long>")).count() == 0


def plain_collocations(rows, least, first, inside=80):
    counts, totals, out = {}, Counter(), []
    for text, lang in rows:
        places = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            places.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, places in counts.items():
        often = {p: a for p, a in places.items() if len(p) > 1 and a >= least}
        held = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= inside * places[p[i : i + k]]}
        ranked = []
        for p, a in often.items():
            if p not in held:
                score, k = min((2_000_000 * a // (places[p[:k]] + places[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), places[p[:k]], places[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("burst,entries", [(50_000, 1_000_000), (3, 40)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, burst, entries):
    random = np.random.RandomState(3)
    words = ["New", "york", "É", "ünder", "of", "the", "a\xa0b", "x" * 3000, "\0"]
    texts = ["".join(w + random.choice([" ", "\t", " ", ", ", "\n", "  "]) for w in random.choice(words, n, p=[0.3, 0.2, 0.1, 0.1, 0.1, 0.1, 0.05, 0.02, 0.03])) for n in random.randint(0, 200, 40)]
    rows = [(t, ["en", "de", None][k % 3], "own") for k, t in enumerate(texts)] + [(None, "en", None), ("", None, None), ("?!", "fr", None), (texts[0], "en", "own")]
    docs = spark.createDataFrame(rows, "text string, lang string, phrase string")
    monkeypatch.setattr(phrase_trie.PhraseTrie.__init__, "__defaults__", (burst,))
    trie, vocabulary = phrase_trie.PhraseTrie(burst), phrase_trie.Words()
    trie.add(vocabulary.numbers(" ".join(texts)))
    kept = trie.take(entries), trie.take(0)
    assert trie.entries == 0 and sum(len(k) for k in kept) > 0
    got = sorted(map(tuple, collocations(docs, least=4, first=30).collect()))
    assert got == plain_collocations([r[:2] for r in rows], 4, 30)


def test_merging_counted_phrases_takes_little_memory():
    random = np.random.default_rng(5)
    windows = np.column_stack([random.integers(2, 40, (200_000, phrase_trie.LONGEST)), np.ones(200_000, np.int64)])
    runs = [run for _, run in phrase_trie.sorted_runs(windows, [b"w%d" % k for k in range(40)], 1)] * 3
    tracemalloc.start()
    assert sum(length == 2 for _, length, _ in phrase_trie.merged_counts(runs, 100)) > 0
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * len(windows) * len(runs)


def test_collocations_of_nothing(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_secrets_below_any_number_of_escapes():
    deep = "%" + "25" * 100_000 + "3Dabcdef123456ghi"
    assert ("assign", 2, 8 + 2 + len(deep), 1) in secret_scan.find_spans("a password" + deep)
    mixed = "%5Cu0025" + "5Cu0025" * 20_000 + "3Dabcdef123456ghi"
    assert ("assign", 0, 8 + len(mixed), 1) in secret_scan.find_spans("password" + mixed)


def test_secrets_in_unpacked_data_of_any_size(monkeypatch):
    monkeypatch.setattr(secret_scan, "PIECE", 1 << 12)
    monkeypatch.setattr(secret_scan, "OVERLAP", 1 << 8)
    for before in (0, 4_070, 4_090, 50_000):
        packed = base64.b64encode(gzip.compress(b"." * before + SECRET.encode() + b"\n" * 9_000)).decode()
        assert secret_scan.find_spans(f"x {packed}") == [("assign", 2, 2 + len(packed), 1)]
