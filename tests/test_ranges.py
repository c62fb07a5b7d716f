"""Ranks and medians within groups, one of them much larger than the rest."""

from __future__ import annotations

from statistics import median

import numpy as np
from pyspark.sql import functions as F

from maillard.operators.ranges import column_medians, medians, running_total


def test_medians_of_groups_of_any_size(spark):
    random = np.random.RandomState(2)
    values = {g: random.choice([random.normal(size=n), np.round(random.normal(size=n), 1)][g % 2], n).tolist() for g, n in enumerate([1, 2, 3, 4, 5, 8, 9, 3000])}
    rows = [(g, v) for g, vs in values.items() for v in vs] + [(3, None), (77, None), (None, 4.0), (None, 1.0), (None, 3.0)]
    got = {r.g: r.middle for r in medians(spark.createDataFrame(rows, "g int, v double"), ["g"], "v", "middle").collect()}
    assert {g: m for g, m in got.items() if g is not None} == {g: median(vs) for g, vs in values.items()}


def test_column_medians_of_gathered_and_large_groups(spark):
    random = np.random.RandomState(3)
    rows = [(g, float(x), None if g == 2 or x > 60 else float(x) / 10) for g, n in enumerate([1, 2, 7, 40, 501]) for x in random.randint(0, 99, n)]
    got = column_medians(spark.createDataFrame(rows, "g int, v double, w double"), ["g"], ["v", "w"], whole=20).collect()
    middle = lambda values: median(values) if values else None
    want = {(g, *(middle([r[c] for r in rows if r[0] == g and r[c] is not None]) for c in (1, 2))) for g in range(5)}
    assert {tuple(r) for r in got} == want and len(got) == 5


def test_running_total_cuts_a_large_group(spark):
    rows = spark.range(20_000).select((F.col("id") % 50 == 0).alias("rare"), F.hash("id").alias("key"), "id")
    got = running_total(rows, ["rare"], ["key", "id"], F.lit(2), "before").toPandas()
    for _, group in got.groupby("rare"):
        assert group.sort_values(["key", "id"]).before.tolist() == list(range(0, 2 * len(group), 2))
