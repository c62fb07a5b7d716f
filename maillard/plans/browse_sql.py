"""Reference SQL (DuckDB dialect) for the browse-log jobs and the general search.

Each request is answered on its own here (per-request windows); tests compare
the results with ``maillard.plans.browse``.
"""

from __future__ import annotations

from maillard.plans.extracts_sql import _CHAIN, _SCORED, _WS, _strip

_NAMES = [
    "Category", "Food", "Total", "TotalPercentile", "TotalZscore", "CrosslinkingSubtotal",
    "CrosslinkingPercentile", "CrosslinkingZscore", "NonCrosslinkingSubtotal",
    "NonCrosslinkingPercentile", "NonCrosslinkingZscore", "CML", "CEL", "GOLD", "G-H1", "MOLD",
    "MG-H2", "MG-H1/3", "Pentosidine", "Argpyrimidine",
]
_COLS = [n.replace("-", "_").replace("/", "_") for n in _NAMES]
_NAME_LIST = ", ".join(f"'{n}'" for n in _NAMES)

_TOKEN = '"[^"]*"|[^"' + _WS[1:-1] + "]+"


def _num(c: str) -> str:
    fixed = f"printf('%.2f', round({c}, 2))"
    trimmed = f"regexp_replace(regexp_replace({fixed}, '0+$', ''), '\\.$', '')"
    return f"coalesce(CASE WHEN {trimmed} = '-0' THEN '0' ELSE {trimmed} END, '')"


DISPLAY = "lower(concat_ws(' ', coalesce(Category, ''), coalesce(Food, ''), " + ", ".join(_num(c) for c in _COLS[2:]) + "))"


def _tokens(expr: str) -> str:
    raw = f"regexp_extract_all(coalesce({expr}, ''), '{_TOKEN}')"
    unq = (
        f"list_transform({raw}, lambda t: lower(CASE WHEN len(t) >= 2 AND starts_with(t, '\"') "
        f"AND ends_with(t, '\"') THEN t[2:-2] ELSE t END))"
    )
    return f"list_filter({unq}, lambda t: len(t) > 0)"


def _all_match(tokens: str, text: str) -> str:
    return f"coalesce(list_bool_and(list_transform({tokens}, lambda t: contains({text}, t))), true)"


SEARCH_ALL_COLUMNS_SQL = (
    _CHAIN + _SCORED
    + f"""
SELECT path, row_index FROM scored
WHERE {_all_match(_tokens("'beef \"pan-fried\"'"), DISPLAY)}"""
)

_REQ = f"""
WITH req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM browse_requests) WHERE rn = 1
),
chk AS (
  SELECT *, CASE WHEN page_length NOT IN (25, 50, 100, 200) THEN 'page_length'
                 WHEN page_index < 0 THEN 'page_index'
                 WHEN sort_column IS NOT NULL AND sort_column NOT IN ({_NAME_LIST}) THEN 'sort_column' END AS reason
  FROM req
)"""

INVALID_BROWSE_REQUESTS_SQL = _REQ + "\nSELECT request_id, reason FROM chk WHERE reason IS NOT NULL"

BROWSE_TERM_COUNTS_SQL = (
    _REQ
    + f""",
t AS (SELECT request_id, session_id, path, lower({_strip('food_term')}) AS term FROM chk
      WHERE reason IS NULL AND food_term IS NOT NULL),
c AS (SELECT term, count(DISTINCT request_id) AS requests, count(DISTINCT session_id) AS sessions,
             count(DISTINCT path) AS paths FROM t WHERE term <> '' GROUP BY term)
SELECT term, requests, sessions, paths,
       CAST(row_number() OVER (ORDER BY requests DESC, term) AS INTEGER) AS rank FROM c"""
)

BROWSE_SESSIONS_SQL = (
    _REQ
    + f"""
SELECT session_id, count(*) AS requests, min(requested_at) AS first_at, max(requested_at) AS last_at,
  CAST(floor((epoch_us(max(requested_at)) - epoch_us(min(requested_at))) / 1000000) AS BIGINT) AS span_seconds,
  count(DISTINCT path) AS paths,
  count(*) FILTER (WHERE {_strip('food_term')} <> '' OR {_strip('search_term')} <> '') AS searched,
  CAST(max(page_index) AS INTEGER) AS deepest_page
FROM req GROUP BY session_id"""
)

_ANSWER = (
    _CHAIN + _SCORED
    + "," + _REQ.replace("WITH req AS", "req AS")
    + f""",
valid AS (SELECT * FROM chk WHERE reason IS NULL),
disp AS (SELECT *, {DISPLAY} AS disp FROM scored),
m AS (
  SELECT v.request_id, v.sort_column, v.sort_desc, v.page_length, v.page_index, d.*
  FROM valid v JOIN disp d ON d.path = v.path
  WHERE (coalesce(v.food_term, '') = '' OR contains(lower(d.Food), lower(v.food_term)))
    AND {_all_match(_tokens('v.search_term'), 'd.disp')}
)"""
)

BROWSE_PAGE_INFO_SQL = (
    _ANSWER
    + """,
tot AS (SELECT path, count(*) AS n FROM scored GROUP BY path),
cnt AS (SELECT request_id, count(*) AS n FROM m GROUP BY request_id),
f AS (
  SELECT v.request_id, coalesce(tot.n, 0) AS total_rows, coalesce(cnt.n, 0) AS matching_rows,
         CAST(v.page_index AS BIGINT) * v.page_length + 1 AS fs,
         least((CAST(v.page_index AS BIGINT) + 1) * v.page_length, coalesce(cnt.n, 0)) AS ls
  FROM valid v LEFT JOIN tot ON tot.path = v.path LEFT JOIN cnt ON cnt.request_id = v.request_id
)
SELECT request_id, CAST(total_rows AS BIGINT) AS total_rows, CAST(matching_rows AS BIGINT) AS matching_rows,
  CAST(CASE WHEN fs <= matching_rows THEN fs ELSE 0 END AS BIGINT) AS first_shown,
  CAST(CASE WHEN fs <= matching_rows THEN ls ELSE 0 END AS BIGINT) AS last_shown
FROM f"""
)

def _published(c: str) -> str:
    return f"sign({c}) * floor(abs({c}) * 100 + 0.5 + 1e-7) / 100"


_NUM_CASE = "CASE sort_column " + " ".join(f"WHEN '{n}' THEN {_published(c)}" for n, c in zip(_NAMES[2:], _COLS[2:])) + " END"
_TXT_CASE = "CASE sort_column WHEN 'Category' THEN Category WHEN 'Food' THEN Food END"
_IS_TXT = "coalesce(sort_column IN ('Category', 'Food'), false)"
_DESC = f"coalesce(sort_desc, NOT {_IS_TXT})"

BROWSE_PAGES_SQL = (
    _ANSWER
    + f""",
r AS (
  SELECT request_id, page_length, page_index, row_index,
    row_number() OVER (PARTITION BY request_id ORDER BY
      CASE WHEN {_DESC} THEN -({_NUM_CASE}) ELSE {_NUM_CASE} END ASC NULLS LAST,
      CASE WHEN {_IS_TXT} AND NOT {_DESC} THEN {_TXT_CASE} END ASC NULLS LAST,
      CASE WHEN {_IS_TXT} AND {_DESC} THEN {_TXT_CASE} END DESC NULLS LAST,
      position) AS rk
  FROM m
)
SELECT request_id, CAST(rk - page_index * page_length AS INTEGER) AS slot, row_index
FROM r WHERE rk > page_index * page_length AND rk <= (page_index + 1) * page_length"""
)

BROWSE_ZERO_RESULT_TERMS_SQL = (
    _CHAIN + "," + _REQ.replace("WITH req AS", "req AS")
    + f""",
asked AS (
  SELECT path, lower({_strip('food_term')}) AS term, request_id, session_id FROM chk
  WHERE reason IS NULL AND path IN (SELECT path FROM typed)
)
SELECT a.path, a.term, count(DISTINCT request_id) AS requests, count(DISTINCT session_id) AS sessions
FROM asked a
WHERE a.term <> '' AND NOT EXISTS (SELECT 1 FROM typed t WHERE t.path = a.path AND contains(lower(t.Food), a.term))
GROUP BY a.path, a.term"""
)
