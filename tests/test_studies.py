"""Uploads of one study are found as by comparing all pairs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from conftest import scale_dir
from maillard.operators import studies
from maillard.operators.components import least_reachable
from maillard.operators.set_similarity import possible_pairs, similar_sets
from maillard.plans import studies as plans
from maillard.sources.tables import Corpus


def plain_pairs(sets, num, den):
    found = set()
    for a, b in combinations(sorted(sets), 2):
        shared, united = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if shared * den >= united * num:
            found.add((a, b, shared, united))
    return found


@pytest.mark.parametrize("part", [(1, 2), (4, 5), (1, 1)])
def test_similar_sets_are_those_of_all_pairs(spark, part):
    random = np.random.RandomState(5)
    sets = {f"s{k:02}": set(random.choice(60, random.randint(1, 40)).tolist()) for k in range(40)}
    for k in range(0, 20, 2):  # changed copies, so that pairs of every similarity exist
        sets[f"s{k + 1:02}"] = set(list(sets[f"s{k:02}"])[k // 2 :]) | {100 + k}
    members = spark.createDataFrame([(s, str(i)) for s, items in sets.items() for i in items], "set string, item string")
    assert {tuple(r) for r in similar_sets(members, part).collect()} == plain_pairs(sets, *part)


def test_sets_with_few_common_items_are_not_compared(spark):
    """Every two of these sets have rare items in common, but only the copies are similar."""
    random = np.random.RandomState(7)
    sets = {f"s{k:03}": set(random.choice(300, 40, replace=False).tolist()) for k in range(200)}
    for k in range(0, 20, 2):
        sets[f"s{k + 1:03}"] = sets[f"s{k:03}"] - {min(sets[f"s{k:03}"])}
    members = spark.createDataFrame([(s, str(i)) for s, items in sets.items() for i in items], "set string, item string")
    pairs = {(r.a, r.b) for r in possible_pairs(members, (1, 2)).collect()}
    assert pairs >= {(a, b) for a, b, *_ in plain_pairs(sets, 1, 2)}
    assert len(pairs) < 50


def test_least_reachable_in_chains_and_stars(spark):
    chain = [(f"c{k:03}", f"c{k + 1:03}") for k in range(70)]
    star = [("z", f"s{k:03}") for k in range(200)]
    nodes = {n for link in chain + star for n in link} | {"alone"}
    got = least_reachable(spark.createDataFrame([(n,) for n in nodes], "node string"), spark.createDataFrame(chain[::-1] + star + [("alone", "alone")], "a string, b string"))
    want = {n: "c000" if n[0] == "c" else n if n == "alone" else "s000" for n in nodes}
    assert {r.node: r.root for r in got.collect()} == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_studies_of_the_upload_tables(spark, scale):
    files = {r.path: (bytes(r.content), r.modification_time) for r in Corpus(spark, scale_dir(scale)).uploads().collect()}
    sets = {}
    for r in plans.uploaded_names(Corpus(spark, scale_dir(scale)).uploads()).collect():
        sets.setdefault(r.path, set()).add(r.name)
    links = plain_pairs(sets, *studies.SAME_STUDY)
    want = {(a, b, shared, shared / united) for a, b, shared, united in links if files[a][0] != files[b][0]}
    assert {tuple(r) for r in plans.file_similarity(spark, scale_dir(scale)).collect()} == want
    study = {p: p for p in sets}
    for _ in sets:
        for a, b, *_ in links:
            study[a] = study[b] = min(study[a], study[b])
    groups = {s: [p for p in sets if study[p] == s] for s in study.values()}
    rows = {(p, s, len(g), p == max(g, key=lambda f: (files[f][1], f))) for s, g in groups.items() for p in g}
    assert {tuple(r) for r in plans.latest_study_uploads(spark, scale_dir(scale)).collect()} == rows


def test_files_with_equal_names_are_one_set(spark):
    names = [(p, n) for p in ("b", "c", "a") for n in ("x", "y")] + [("d", "x")]
    got = studies.name_sets(spark.createDataFrame(names, "path string, name string"))
    assert {(r.path, r.set) for r in got.collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d")}


def test_an_update_ends_as_publishing_everything_at_once(spark, tmp_path):
    root = scale_dir("sf0.001")
    corpus = Corpus(spark, root)
    got = {r.path: r for r in plans.update_published_studies(spark, root, str(tmp_path / "two")).collect()}
    at_once = plans.StudyPages(spark, root, str(tmp_path / "one"))
    at_once.publish(corpus.uploads())
    assert {tuple(r) for r in at_once.uploads().drop("reason").collect()} == {tuple(r) for r in got.values()}
    updated = plans.StudyPages(spark, root, str(tmp_path / "two"))
    records = [sorted(tuple(r) for r in s.pages.records().collect()) for s in (updated, at_once)]
    assert records[0] == records[1]
    # By plain rules: the newest accepted upload of each study, and rejected ones never replace it.
    times = {r.path: r.modification_time for r in corpus.uploads().select("path", "modification_time").collect()}
    study = {r.path: r.study for r in plans.latest_study_uploads(spark, root).collect()}
    assert set(got) == {p for p in times if p.lower().endswith(".docx")}
    accepted = [p for p, r in got.items() if r.status in ("published", "superseded")]
    for p, r in got.items():
        assert r.study == study.get(p)
        if p in accepted:
            rivals = [q for q in accepted if q == p or study.get(p) and study.get(q) == study[p]]
            assert r.status == ("published" if p == max(rivals, key=lambda q: (times[q], q)) else "superseded")
    sizes = {p: sum(1 for r in records[0] if r[0] == p and r[1] == "scored") for p in got}
    assert sizes == {p: r.scored_rows for p, r in got.items()}
    assert any(r.status == "superseded" for r in got.values())
