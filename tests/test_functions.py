"""Column expressions: stripping, measure parsing, display, labels, buckets, tokens."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from maillard.functions.buckets import text_bucket, value_bucket
from maillard.functions.labels import DEFAULT_METHODS, suffix_label
from maillard.functions.text import display_number, is_measure_text, parse_measure, strip_cell, strip_text


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_removes_unicode_space(spark):
    assert one(spark, strip_text, "\t Meat \n") == "Meat"
    assert one(spark, strip_text, "　Egg (raw) ") == "Egg (raw)"
    assert one(spark, strip_text, "a  b") == "a  b"
    assert one(spark, strip_cell, None) == ""
    assert one(spark, strip_text, None) is None


def test_measure_text_rules(spark):
    good = ["1", "-2.5", "+.5", "3.", "1e3", "2.5E-2", "nan", "NaN", " 0.2 "]
    bad = ["", "ND", "1,5", "<0.05", "n.d.", "0.2*", "1_000", "1d", ".", "e5"]
    rows = [(v,) for v in good + bad]
    df = spark.createDataFrame(rows, "v string").select(is_measure_text(strip_cell(F.col("v"))).alias("ok"))
    assert [r["ok"] for r in df.collect()] == [True] * len(good) + [False] * len(bad)


def test_parse_measure(spark):
    df = spark.createDataFrame([("1.25",), ("nan",), ("NAN",), ("-0.5e1",)], "v string")
    got = [r["x"] for r in df.select(parse_measure(F.col("v")).alias("x")).collect()]
    assert got == [1.25, None, None, -5.0]


def test_display_number(spark):
    df = spark.createDataFrame([(3.0,), (0.5,), (40.75,), (-0.2,), (None,), (-0.001,), (100.0,)], "v double")
    got = [r["s"] for r in df.select(display_number(F.col("v")).alias("s")).collect()]
    assert got == ["3", "0.5", "40.75", "-0.2", "", "0", "100"]


def test_suffix_label_default_and_qualified(spark):
    names = ["Beef (roasted)", "Milk (UHT)", "Beef (lean, boiled)", "Egg(raw)", "Egg (Raw)",
             "Egg (raw) sliced", "Chicken (deep-fried)", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    out = df.select(
        suffix_label(F.col("n"), DEFAULT_METHODS).alias("d"),
        suffix_label(F.col("n"), DEFAULT_METHODS, qualified=True).alias("q"),
    ).collect()
    assert [r["d"] for r in out] == ["roasted", "UHT", None, None, None, None, "deep-fried", None]
    assert [r["q"] for r in out] == ["roasted", "UHT", "boiled", None, None, None, "deep-fried", None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=2, max_size=40))
def test_value_bucket_is_monotone(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", value_bucket(F.col("x")).alias("b")).collect()
    pairs = sorted((r["x"], r["b"]) for r in rows)
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=6), min_size=2, max_size=30))
def test_text_bucket_is_monotone(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", text_bucket(F.col("s")).alias("b")).collect()
    pairs = sorted(((r["s"].encode("utf-8"), r["b"]) for r in rows))
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
