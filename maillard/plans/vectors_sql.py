"""Reference SQL (DuckDB dialect) for the embedding-store jobs.

Plain single-node statements over the input tables as views; tests compare
them with ``maillard.plans.vectors``. Nearest neighbours here are brute force.
"""

from __future__ import annotations

from maillard.plans.extracts_sql import _CHAIN, _SCORED

_CURRENT = """
cv AS (
  SELECT encoder_id, text, embedding, stored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY encoder_id, text ORDER BY stored_at DESC) AS r
    FROM text_vectors) WHERE r = 1
)"""

_REASON = """CASE WHEN embedding IS NULL THEN 'null'
       WHEN len(embedding) <> 64 THEN 'dimension'
       WHEN list_bool_and(list_transform(embedding, lambda e: coalesce(e = 0, false))) THEN 'zero'
       WHEN list_bool_or(list_transform(embedding, lambda e: e IS NULL OR isnan(e))) THEN 'element' END"""

_USABLE = f"""
usable AS (SELECT encoder_id, text, CAST(embedding AS DOUBLE[]) AS v FROM cv WHERE ({_REASON}) IS NULL),
anchor AS (SELECT encoder_id, v AS a FROM usable WHERE text = 'Food')"""


def _dist(a: str, b: str) -> str:
    return (
        f"(1 - list_dot_product({a}, {b}) / nullif(sqrt(list_dot_product({a}, {a})) * "
        f"sqrt(list_dot_product({b}, {b})), 0))"
    )


CURRENT_TEXT_VECTORS_SQL = "WITH" + _CURRENT + "\nSELECT * FROM cv"

INVALID_VECTORS_SQL = (
    "WITH" + _CURRENT
    + f"""
SELECT encoder_id, text, reason, CAST(CASE WHEN reason = 'null' THEN NULL ELSE len(embedding) END AS INTEGER) AS length
FROM (SELECT *, {_REASON} AS reason FROM cv) WHERE reason IS NOT NULL"""
)

ANCHOR_DISTANCES_SQL = (
    "WITH" + _CURRENT + "," + _USABLE
    + f"""
SELECT u.encoder_id, u.text, {_dist('u.v', 'x.a')} AS distance
FROM usable u JOIN anchor x ON u.encoder_id = x.encoder_id"""
)

DISTANCE_RANGE_CHECK_SQL = (
    "WITH" + _CURRENT + "," + _USABLE
    + f""",
d AS (SELECT u.encoder_id, {_dist('u.v', 'x.a')} AS distance
      FROM usable u JOIN anchor x ON u.encoder_id = x.encoder_id)
SELECT encoder_id, count(*) AS checked,
  count(*) FILTER (WHERE distance < -1e-9 OR distance > 1 + 1e-9) AS out_of_range,
  min(distance) AS min_distance, max(distance) AS max_distance,
  count(*) FILTER (WHERE distance < -1e-9 OR distance > 1 + 1e-9) = 0 AS passed
FROM d GROUP BY encoder_id"""
)

_TEXTS = """,
texts AS (SELECT DISTINCT Food AS text FROM scored WHERE Food IS NOT NULL)"""

_VEC_CHAIN = _CHAIN + _SCORED + _TEXTS + "," + _CURRENT + "," + _USABLE

TEXTS_TO_EMBED_SQL = (
    _VEC_CHAIN
    + """
SELECT e.encoder_id, t.text
FROM (SELECT DISTINCT encoder_id FROM cv) e,
     (SELECT text FROM texts UNION SELECT 'Food') t
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.encoder_id = e.encoder_id AND u.text = t.text)"""
)


def _centrality(encoder: str) -> str:
    return f""",
dist AS (
  SELECT t.text, {_dist('u.v', '(SELECT a FROM anchor WHERE encoder_id = ' + repr(encoder) + ')')} AS distance
  FROM texts t LEFT JOIN usable u ON u.text = t.text AND u.encoder_id = '{encoder}'
)"""


CENTRALITY_SQL = (
    _VEC_CHAIN + _centrality("enc-pos-64")
    + """
SELECT text, CASE WHEN distance < 0 THEN 0.0 ELSE distance END AS distance,
       100 * (1 - CASE WHEN distance < 0 THEN 0.0 ELSE distance END) AS centrality
FROM dist"""
)

SCALED_CENTRALITY_SQL = (
    _VEC_CHAIN + _centrality("enc-signed-64")
    + """,
b AS (SELECT min(distance) AS lo, max(distance) AS hi FROM dist)
SELECT text, distance,
  100 * (1 - CASE WHEN distance IS NULL THEN NULL WHEN hi = lo THEN 0.0
                  ELSE least(1.0, greatest(0.0, (distance - lo) / (hi - lo))) END) AS centrality
FROM dist, b"""
)

CENTRALITY_RANKING_SQL = (
    _VEC_CHAIN + _centrality("enc-pos-64")
    + """,
c AS (SELECT text, 100 * (1 - CASE WHEN distance < 0 THEN 0.0 ELSE distance END) AS centrality FROM dist)
SELECT text, CAST(row_number() OVER (ORDER BY centrality DESC NULLS LAST, text) AS INTEGER) AS rank, centrality
FROM c"""
)

SCORED_TABLE_WITH_CENTRALITY_SQL = (
    _CHAIN + _SCORED + "," + _CURRENT + "," + _USABLE
    + f""",
pt AS (SELECT DISTINCT path, Food AS text FROM scored),
dist AS (
  SELECT pt.path, pt.text,
    {_dist('u.v', "(SELECT a FROM anchor WHERE encoder_id = 'enc-pos-64')")} AS d
  FROM pt LEFT JOIN usable u ON u.text = pt.text AND u.encoder_id = 'enc-pos-64'
),
dd AS (SELECT path, text, CASE WHEN d < 0 THEN 0.0 ELSE d END AS d FROM dist),
b AS (SELECT path, min(d) AS lo, max(d) AS hi FROM dd GROUP BY path),
c AS (
  SELECT dd.path, dd.text,
    100 * (1 - CASE WHEN d IS NULL THEN NULL WHEN hi = lo THEN 0.0
                    ELSE least(1.0, greatest(0.0, (d - lo) / (hi - lo))) END) AS FoodCentrality
  FROM dd JOIN b ON dd.path = b.path
)
SELECT s.path, s.row_index, s.Food, c.FoodCentrality,
  CAST(row_number() OVER (PARTITION BY s.path ORDER BY c.FoodCentrality DESC NULLS LAST, s.position) AS INTEGER) AS rank
FROM scored s LEFT JOIN c ON s.path = c.path AND s.Food = c.text"""
)

INCREMENTAL_EMBEDDINGS_SQL = (
    _CHAIN + _SCORED + _TEXTS
    + """
SELECT 'letters-26' AS encoder_id, text,
  CAST(list_transform(['a','b','c','d','e','f','g','h','i','j','k','l','m','n','o','p','q','r','s','t','u','v','w','x','y','z'],
       lambda ch: length(lower(text)) - length(replace(lower(text), ch, ''))) AS FLOAT[]) AS embedding
FROM (SELECT text FROM texts UNION SELECT 'Food')
WHERE text NOT IN (SELECT text FROM text_vectors WHERE encoder_id = 'letters-26')"""
)

NEAREST_FOODS_SQL = (
    _VEC_CHAIN
    + f""",
tv AS (SELECT t.text, u.v FROM texts t JOIN usable u ON u.text = t.text AND u.encoder_id = 'enc-pos-64'),
pairs AS (SELECT a.text, b.text AS neighbour, {_dist('a.v', 'b.v')} AS distance
          FROM tv a JOIN tv b ON a.text <> b.text)
SELECT text, rank, neighbour, distance FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY text ORDER BY distance, neighbour) AS INTEGER) AS rank FROM pairs)
WHERE rank <= 5"""
)
