"""Scoring: hand-computed cases, edge cases and properties of percentiles and z-scores."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from maillard.operators import joins, scoring, summaries
from maillard.plans.extracts import ExtractPlan

HEADER = ["Food", "Specification", "CML", "CEL", "GOLD", "G-H1", "MOLD", "MG-H2", "MG-H1/3",
          "Pentosidine", "Argpyrimidine"]
T0 = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
SCHEMA = "path string, table_index int, row_index int, cells array<string>, extracted_at timestamp"


def extracts(spark, tables: dict[str, list[list[str]]], header=HEADER):
    rows = []
    for path, data in tables.items():
        rows.append((path, 0, 0, list(header), T0))
        for i, cells in enumerate(data, start=1):
            rows.append((path, 0, i, cells, T0))
    return spark.createDataFrame(rows, SCHEMA)


def plan(spark, tables, header=HEADER):
    return ExtractPlan(spark, scale_dir("sf0.001"), extracts=extracts(spark, tables, header))


HAND = [
    ["Meat", "Beef (roasted)", "10", "8", "2", "4", "1", "3", "10", "1", "1"],
    ["Meat", "Pork (roasted)", "6", "4", "1", "2", "1", "1", "5", "0", "0"],
    ["Dairy", "Milk (UHT)", "3", "2", "0", "1", "0", "1", "3", "0", "0"],
    ["Meat", "Beef (lean, boiled)", "5", "5", "0.5", "2", "0.5", "1", "5", "0", "1"],
]


def test_hand_computed_table(spark):
    p = plan(spark, {"f": HAND})
    got = {r["Food"]: r for r in p.scored.collect()}
    assert [got[f]["position"] for f in ["Milk (UHT)", "Beef (lean, boiled)", "Beef (roasted)", "Pork (roasted)"]] == [1, 2, 3, 4]
    assert got["Milk (UHT)"]["Total"] == 10 and got["Milk (UHT)"]["TotalPercentile"] == 25
    assert got["Beef (lean, boiled)"]["TotalPercentile"] == 62.5
    assert got["Pork (roasted)"]["TotalPercentile"] == 62.5
    assert got["Beef (roasted)"]["TotalPercentile"] == 100
    assert round(got["Milk (UHT)"]["TotalZscore"], 6) == -0.993399
    assert round(got["Beef (roasted)"]["TotalZscore"], 6) == 1.390759
    assert got["Beef (roasted)"]["CrosslinkingSubtotal"] == 4 and got["Beef (roasted)"]["NonCrosslinkingSubtotal"] == 36


def test_hand_computed_summary(spark):
    p = plan(spark, {"f": HAND})
    default = [tuple(r) for r in summaries.summary_by_label(p.scored, p.methods).drop("path").orderBy("position").collect()]
    assert default == [("roasted", 1, 2, 30.0, 3.0, 27.0), ("UHT", 2, 1, 10.0, 0.0, 10.0)]
    qualified = summaries.summary_by_label(p.scored, p.methods, qualified=True).orderBy("position").collect()
    assert [(r["CookingMethod"], r["Count"], r["AvgTotal"]) for r in qualified] == [
        ("boiled", 1, 20.0), ("roasted", 2, 30.0), ("UHT", 1, 10.0)]


def row(name, values):
    return ["Cat", name, *values]


def test_one_row_and_equal_values(spark):
    one = {"one": [row("A", ["1"] * 9)]}
    r = plan(spark, one).scored.first()
    assert r["TotalPercentile"] == 100 and r["TotalZscore"] is None
    equal = {"eq": [row(f"N{i}", ["2"] * 9) for i in range(4)]}
    rows = plan(spark, equal).scored.collect()
    assert {x["TotalPercentile"] for x in rows} == {62.5}
    assert {x["TotalZscore"] for x in rows} == {None}


def test_nan_cells_are_skipped_and_all_nan_sums_to_zero(spark):
    t = {"n": [row("A", ["nan"] * 9), row("B", ["NaN", "1", "nan", "1", "nan", "1", "nan", "1", "nan"])]}
    got = {r["Food"]: r for r in plan(spark, t).scored.collect()}
    assert got["A"]["Total"] == 0.0 and got["A"]["CML"] is None
    assert got["B"]["Total"] == 4.0


def test_bad_cells_reject_the_table(spark):
    for bad in ["", "ND", "1,5"]:
        p = plan(spark, {"bad": [row("A", [bad] + ["1"] * 8)]})
        rej = p.checks.collect()[0]
        assert rej["reason"] == "bad_measure" and rej["bad_cells"] == 1
        assert p.scored.count() == 0


def test_padded_cells_are_stripped(spark):
    t = {"pad": [["\tMeat\n", "Egg (raw) ", " 1 ", "2\n", "　1", "1", "1", "1", "1", "1", "1"]]}
    r = plan(spark, t).scored.first()
    assert (r["Category"], r["Food"], r["CML"], r["CEL"]) == ("Meat", "Egg (raw)", 1.0, 2.0)


def test_header_in_any_order_gives_same_scores(spark):
    perm = [1, 0, 10, 9, 8, 7, 6, 5, 4, 3, 2]
    header = [HEADER[i] for i in perm]
    data = [[r[i] for i in perm] for r in HAND]
    a = sorted(tuple(r) for r in plan(spark, {"f": HAND}).scored.drop("path").collect())
    b = sorted(tuple(r) for r in plan(spark, {"f": data}, header).scored.drop("path").collect())
    assert a == b


def test_percentile_properties_and_partitioning(spark):
    rnd = random.Random(3)
    data = [row(f"F{i}", [str(rnd.choice([0, 0.25, 0.5, 1, 2, 2])) for _ in range(9)]) for i in range(300)]
    p = plan(spark, {"big": data})
    rows = p.scored.collect()
    n = len(rows)
    pct = [r["TotalPercentile"] for r in rows]
    assert all(0 < x <= 100 for x in pct)
    assert abs(sum(pct) / n - 50 * (n + 1) / n) < 1e-9
    z = [r["TotalZscore"] for r in rows]
    mean = sum(z) / n
    sd = (sum((x - mean) ** 2 for x in z) / (n - 1)) ** 0.5
    assert abs(mean) < 1e-9 and abs(sd - 1) < 1e-9
    assert all(abs(r["CrosslinkingSubtotal"] + r["NonCrosslinkingSubtotal"] - r["Total"]) < 1e-9 for r in rows)
    assert sorted(r["position"] for r in rows) == list(range(1, n + 1))
    again = plan(spark, {"big": data})
    again_rows = again.scored.repartition(7).collect()
    assert sorted(tuple(r) for r in rows) == sorted(tuple(r) for r in again_rows)


def test_pooled_scores_whole_corpus(spark):
    p = plan(spark, {"a": HAND[:2], "b": HAND[2:]})
    rows = {r["Food"]: r for r in p.pooled.collect()}
    assert rows["Milk (UHT)"]["TotalPercentile"] == 25 and rows["Beef (roasted)"]["TotalPercentile"] == 100
    assert sorted(r["position"] for r in rows.values()) == [1, 2, 3, 4]


@pytest.mark.parametrize("reason,header,data", [
    ("missing_column", HEADER[:-1], [row("A", ["1"] * 8)]),
    ("duplicate_column", HEADER + ["CML"], [row("A", ["1"] * 10)]),
    ("ragged_row", HEADER, [row("A", ["1"] * 8)]),
])
def test_rejection_reasons(spark, reason, header, data):
    p = plan(spark, {"x": data}, header)
    assert p.checks.first()["reason"] == reason


def test_no_header_is_rejected(spark):
    df = spark.createDataFrame([("x", 0, 1, row("A", ["1"] * 9), T0)], SCHEMA)
    p = ExtractPlan(spark, scale_dir("sf0.001"), extracts=df)
    assert p.checks.first()["reason"] == "no_header"


def test_latest_extraction_wins(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        ("p", 0, 0, HEADER, T0), ("p", 0, 1, row("Old", ["1"] * 9), T0), ("p", 0, 2, row("Gone", ["1"] * 9), T0),
        ("p", 0, 0, HEADER, later), ("p", 0, 1, row("New", ["2"] * 9), later),
        ("p", 0, 1, row("New", ["2"] * 9), later),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    p = ExtractPlan(spark, scale_dir("sf0.001"), extracts=df)
    cur = p.current.collect()
    assert len(cur) == 2 and {r["extracted_at"].replace(tzinfo=None) for r in cur} == {later.replace(tzinfo=None)}
    assert [r["Food"] for r in p.scored.collect()] == ["New"]
    assert p.current.where(F.col("row_index") == 2).count() == 0


def test_large_files_are_scored_like_others(spark, monkeypatch):
    random.seed(4)
    tables = {f"f{k}": [["Meat", f"Food {random.randint(0, 20)}", str(random.randint(0, 5)), *["nan"] * 8] for _ in range(n)] for k, n in enumerate([1, 2, 40, 90])}
    scored = lambda: sorted([round(v, 9) if isinstance(v, float) else str(v) for v in row] for row in plan(spark, tables).scored.collect())
    whole = scored()
    monkeypatch.setattr(scoring, "WHOLE_FILE_ROWS", 30)
    assert scored() == whole and len(whole) == 133


def test_files_of_ordinary_size_are_shuffled_once(spark):
    rows = spark.createDataFrame([("f", 1, "Meat", "Beef", 1.0, 2.0)], "path string, row_index int, Category string, Food string, a double, b double")
    plan_text = scoring.score_whole_files(rows, {"a": "A", "b": "B"})._jdf.queryExecution().executedPlan().toString()
    assert plan_text.count("Exchange ") == 1


def test_rows_of_a_large_file_meet_its_facts_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "CHUNK_ROWS", 10)
    rows = spark.range(400).select(F.lit("f").alias("path"), F.col("id").alias("row_index"))
    facts = spark.createDataFrame([("f", 7), ("g", 8)], "path string, fact int").hint("merge")
    found = joins.join_by_chunks(rows, facts, ["path"])
    assert found.count() == 400 and {r["fact"] for r in found.collect()} == {7}
    assert found.select("path", "chunk").distinct().count() == 40
