"""Reference SQL (DuckDB dialect) for the jobs in ``maillard.plans.foods``."""

from __future__ import annotations

from maillard.plans.extracts_sql import _CHAIN, _PREFIX, _SUM_EXPRS, MEASURES, METHODS, _col, _label, _scores

_COLS = [_col(m) for m, _ in MEASURES]
_PUBLISHED = ", ".join(f"{name}, {prefix}Percentile, {prefix}Zscore" for name, prefix in _PREFIX.items())

MERGED_FOOD_TABLE_SQL = (
    _CHAIN
    + f""",
by_file AS (
  SELECT Food, path, {", ".join(f"median({c}) AS {c}" for c in _COLS)} FROM typed WHERE Food <> '' GROUP BY Food, path
),
merged AS (
  SELECT Food, count(*) AS Files, {", ".join(f"median({c}) AS {c}" for c in _COLS)} FROM by_file GROUP BY Food
),
merged_sums AS (SELECT *, {_SUM_EXPRS} FROM merged),
merged_scores AS (
  SELECT *, CAST(row_number() OVER (ORDER BY Food) AS INTEGER) AS position, {_scores('')} FROM merged_sums
)
SELECT Food, position, Files, {_PUBLISHED}, {", ".join(_COLS)} FROM merged_scores"""
)

COOKING_EFFECTS_SQL = (
    _CHAIN
    + f""",
labelled AS (SELECT path, Food, Total, {_label('Food', False)} AS label FROM summed),
means AS (
  SELECT path, Food[:len(Food) - len(label) - 3] AS base, label, avg(Total) AS mean
  FROM labelled WHERE label IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT c.label, r.mean AS raw, c.mean AS cooked
  FROM means c JOIN means r ON c.path = r.path AND c.base = r.base AND r.label = 'raw' AND r.mean > 0
  WHERE c.label <> 'raw'
)
SELECT label AS CookingMethod, count(*) AS Pairs, avg(raw) AS AvgRawTotal, avg(cooked) AS AvgCookedTotal,
  median(cooked / raw) AS MedianRatio
FROM pairs GROUP BY label"""
)

MEASURE_OUTLIERS_SQL = (
    _CHAIN
    + ",\nlong AS ("
    + " UNION ALL ".join(f"SELECT path, row_index, '{m}' AS measure, Category, Food, {_col(m)} AS value FROM typed" for m, _ in MEASURES)
    + """),
scores AS (
  SELECT *, (value - avg(value) OVER w) / nullif(stddev_samp(value) OVER w, 0) AS zscore
  FROM long WHERE value IS NOT NULL WINDOW w AS (PARTITION BY Category, measure)
)
SELECT * FROM scores WHERE abs(zscore) > 3"""
)
