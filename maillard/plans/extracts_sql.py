"""Reference SQL (DuckDB dialect) for the extraction jobs.

Each constant states, as plain single-node SQL over the input tables
registered as views, what the matching job in ``maillard.plans.extracts``
returns. Tests run both and compare. The SQL is written for clarity, not scale.
"""

from __future__ import annotations

# Unicode white space, as an RE2 character class.
_WS = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), '^{_WS}+|{_WS}+\\z', '', 'g')"


def _is_measure(expr: str) -> str:
    return (
        f"(regexp_full_match({expr}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
        f" OR lower({expr}) = 'nan')"
    )


# The nine measures in catalogue order with their crosslinking flags.
MEASURES = [
    ("CML", False), ("CEL", False), ("GOLD", True), ("G-H1", False), ("MOLD", True),
    ("MG-H2", False), ("MG-H1/3", False), ("Pentosidine", True), ("Argpyrimidine", False),
]
REQUIRED = ["Food", "Specification"] + [m for m, _ in MEASURES]
METHODS = [
    "boiled", "caramelized", "deep-fried", "pan-fried", "pasteurized", "pickled",
    "raw", "roasted", "steamed", "stewed", "stir-fried", "UHT",
]


def _col(name: str) -> str:
    return name.replace("-", "_").replace("/", "_")


def _pos(name: str) -> str:
    return "pos_" + _col(name)


_POSITIONS = ",\n    ".join(
    f"coalesce(list_position(header, '{n}'), 0) AS {_pos(n)}" for n in REQUIRED
)
_MISSING = " OR ".join(f"NOT list_contains(header, '{n}')" for n in REQUIRED)
_BAD = " + ".join(
    f"(CASE WHEN len(cells) >= {_pos(m)} AND NOT {_is_measure(_strip(f'cells[{_pos(m)}]'))} THEN 1 ELSE 0 END)"
    for m, _ in MEASURES
)


def _parse(m: str) -> str:
    s = _strip(f"cells[{_pos(m)}]")
    return f"(CASE WHEN lower({s}) = 'nan' THEN NULL ELSE CAST({s} AS DOUBLE) END) AS {_col(m)}"


_CURRENT = """
cur AS (
  SELECT DISTINCT r.path, r.table_index, r.row_index, r.cells, r.extracted_at
  FROM row_extracts r
  JOIN (SELECT path, max(extracted_at) AS m FROM row_extracts GROUP BY path) l
    ON r.path = l.path AND r.extracted_at = l.m
)"""

_HEADERS = f"""
hdr AS (
  SELECT path, table_index, header, ncols,
    {_POSITIONS},
    ({_MISSING}) AS missing,
    len(list_distinct(header)) < len(header) AS duplicated
  FROM (SELECT path, table_index, list_transform(cells, lambda c: {_strip('c')}) AS header,
               len(cells) AS ncols
        FROM cur WHERE row_index = 0)
)"""

_CHECKS = f"""
h0 AS (SELECT * FROM hdr WHERE table_index = 0),
data0 AS (
  SELECT c.row_index, c.cells, h.*
  FROM cur c JOIN h0 h ON c.path = h.path
  WHERE c.table_index = 0 AND c.row_index > 0
),
rowchk AS (
  SELECT path, max(CASE WHEN len(cells) <> ncols THEN 1 ELSE 0 END) AS ragged,
         sum({_BAD}) AS bad
  FROM data0 GROUP BY path
),
checks AS (
  SELECT p.path,
    CASE WHEN h.path IS NULL THEN 'no_header'
         WHEN h.missing THEN 'missing_column'
         WHEN h.duplicated THEN 'duplicate_column'
         WHEN coalesce(r.ragged, 0) > 0 THEN 'ragged_row'
         WHEN coalesce(r.bad, 0) > 0 THEN 'bad_measure' END AS reason,
    coalesce(r.bad, 0) AS bad, h.ncols
  FROM (SELECT DISTINCT path FROM cur) p
  LEFT JOIN h0 h ON p.path = h.path
  LEFT JOIN rowchk r ON p.path = r.path
)"""

_SUMS = {
    "Total": [_col(m) for m, _ in MEASURES],
    "CrosslinkingSubtotal": [_col(m) for m, x in MEASURES if x],
    "NonCrosslinkingSubtotal": [_col(m) for m, x in MEASURES if not x],
}
_PREFIX = {"Total": "Total", "CrosslinkingSubtotal": "Crosslinking", "NonCrosslinkingSubtotal": "NonCrosslinking"}
_SUM_EXPRS = ",\n    ".join(
    "0.0" + "".join(f" + coalesce({c}, 0.0)" for c in cols) + f" AS {name}" for name, cols in _SUMS.items()
)


def _scores(part: str) -> str:
    over = f"PARTITION BY {part}" if part else ""
    items = []
    for name, prefix in _PREFIX.items():
        by = f"{part}, {name}" if part else name
        items.append(
            f"100.0 * (rank() OVER ({over} ORDER BY {name}) - 1 + (count(*) OVER (PARTITION BY {by}) + 1) / 2.0)"
            f" / count(*) OVER ({over}) AS {prefix}Percentile"
        )
        items.append(
            f"({name} - avg({name}) OVER ({over})) / nullif(stddev_samp({name}) OVER ({over}), 0) AS {prefix}Zscore"
        )
    return ",\n    ".join(items)


_TYPED = f"""
typed AS (
  SELECT d.path, d.row_index,
    {_strip('cells[pos_Food]')} AS Category,
    {_strip('cells[pos_Specification]')} AS Food,
    {", ".join(_parse(m) for m, _ in MEASURES)}
  FROM data0 d JOIN checks k ON d.path = k.path WHERE k.reason IS NULL
),
summed AS (SELECT *, {_SUM_EXPRS} FROM typed)"""

_CHAIN = "WITH" + _CURRENT + "," + _HEADERS + "," + _CHECKS + "," + _TYPED

_PUBLISHED = (
    "Category, Food, Total, TotalPercentile, TotalZscore, CrosslinkingSubtotal, "
    "CrosslinkingPercentile, CrosslinkingZscore, NonCrosslinkingSubtotal, "
    "NonCrosslinkingPercentile, NonCrosslinkingZscore, "
    + ", ".join(_col(m) for m, _ in MEASURES)
)

_SCORED = f""",
scored AS (
  SELECT path, row_index,
    CAST(row_number() OVER (PARTITION BY path ORDER BY Category, Food, row_index) AS INTEGER) AS position,
    Category, Food, Total, CrosslinkingSubtotal, NonCrosslinkingSubtotal,
    {_scores('path')},
    {", ".join(_col(m) for m, _ in MEASURES)}
  FROM summed
)"""


def _label(food: str, qualified: bool) -> str:
    whens = []
    for m in METHODS:
        cond = f"suffix({food}, ' ({m})')"
        if qualified:
            cond += f" OR suffix({food}, ' {m})')"
        whens.append(f"WHEN {cond} THEN '{m}'")
    return "CASE " + " ".join(whens) + " END"


CURRENT_ROW_EXTRACTS_SQL = "WITH" + _CURRENT + "\nSELECT * FROM cur"

REJECTED_TABLES_SQL = (
    _CHAIN
    + """
SELECT path, reason, CAST(CASE WHEN reason = 'bad_measure' THEN bad ELSE 0 END AS BIGINT) AS bad_cells
FROM checks WHERE reason IS NOT NULL"""
)

CAST_MEASURES_SQL = _CHAIN + "\nSELECT path, row_index, " + ", ".join(_col(m) for m, _ in MEASURES) + " FROM typed"

SCORED_TABLE_SQL = _CHAIN + _SCORED + f"\nSELECT path, row_index, position, {_PUBLISHED} FROM scored"

POOLED_SCORED_TABLE_SQL = (
    _CHAIN
    + f""",
pooled AS (
  SELECT path, row_index,
    CAST(row_number() OVER (ORDER BY Category, Food, path, row_index) AS INTEGER) AS position,
    Category, Food, Total, CrosslinkingSubtotal, NonCrosslinkingSubtotal,
    {_scores('')},
    {", ".join(_col(m) for m, _ in MEASURES)}
  FROM summed
)
SELECT path, row_index, position, {_PUBLISHED} FROM pooled"""
)


def _summary(qualified: bool, per_path: bool) -> str:
    part = "path" if per_path else ""
    sel = "path, " if per_path else ""
    over = f"PARTITION BY {part} " if part else ""
    return (
        _CHAIN
        + _SCORED
        + f""",
labelled AS (SELECT {sel}{_label('Food', qualified)} AS CookingMethod, Total, CrosslinkingSubtotal,
                    NonCrosslinkingSubtotal FROM scored),
grouped AS (
  SELECT {sel}CookingMethod, count(*) AS Count, avg(Total) AS AvgTotal,
         avg(CrosslinkingSubtotal) AS AvgCrosslinkingSubtotal,
         avg(NonCrosslinkingSubtotal) AS AvgNonCrosslinkingSubtotal
  FROM labelled WHERE CookingMethod IS NOT NULL GROUP BY {sel}CookingMethod
)
SELECT {sel}CookingMethod,
  CAST(row_number() OVER ({over}ORDER BY lower(CookingMethod), CookingMethod) AS INTEGER) AS position,
  Count, AvgTotal, AvgCrosslinkingSubtotal, AvgNonCrosslinkingSubtotal
FROM grouped"""
    )


SUMMARY_BY_LABEL_SQL = _summary(False, True)
SUMMARY_BY_LABEL_QUALIFIED_SQL = _summary(True, True)
POOLED_SUMMARY_BY_LABEL_SQL = _summary(False, False)

FOOD_LABELS_SQL = (
    _CHAIN + _SCORED
    + f"\nSELECT path, row_index, Food, {_label('Food', False)} AS CookingMethod,"
    f" {_label('Food', True)} AS qualified FROM scored"
)

UNLABELLED_FOODS_SQL = (
    _CHAIN + _SCORED + f"\nSELECT path, row_index, Food FROM scored WHERE ({_label('Food', False)}) IS NULL"
)

CATEGORY_SUMMARY_SQL = (
    _CHAIN + _SCORED
    + """
SELECT path, Category, count(*) AS Count, avg(Total) AS AvgTotal, min(Total) AS MinTotal,
       max(Total) AS MaxTotal
FROM scored GROUP BY path, Category"""
)

POOLED_CATEGORY_SUMMARY_SQL = (
    _CHAIN + _SCORED
    + """
SELECT Category, count(*) AS Count, avg(Total) AS AvgTotal, min(Total) AS MinTotal, max(Total) AS MaxTotal
FROM scored GROUP BY Category"""
)

FOOD_ACROSS_FILES_SQL = (
    _CHAIN + _SCORED
    + """
SELECT Food, count(DISTINCT path) AS Files, count(*) AS Rows, avg(Total) AS AvgTotal,
       min(Total) AS MinTotal, max(Total) AS MaxTotal, max(Total) - min(Total) AS SpreadTotal
FROM scored WHERE Food IS NOT NULL GROUP BY Food"""
)

TABLE_PROFILE_SQL = (
    _CHAIN + _SCORED
    + """
SELECT k.path, CAST(count(s.row_index) AS BIGINT) AS rows, CAST(k.ncols AS INTEGER) AS columns,
  min(s.Total) AS min_total, max(s.Total) AS max_total,
  min(s.CrosslinkingSubtotal) AS min_crosslinking, max(s.CrosslinkingSubtotal) AS max_crosslinking,
  min(s.NonCrosslinkingSubtotal) AS min_noncrosslinking, max(s.NonCrosslinkingSubtotal) AS max_noncrosslinking
FROM checks k LEFT JOIN scored s ON k.path = s.path
WHERE k.reason IS NULL GROUP BY k.path, k.ncols"""
)

TOP_FOODS_BY_TOTAL_SQL = (
    _CHAIN + _SCORED
    + """
SELECT path, rank, row_index, Food, Total FROM (
  SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY Total DESC, position) AS INTEGER) AS rank,
         row_index, Food, Total FROM scored)
WHERE rank <= 10"""
)

SEARCH_FOOD_NAMES_SQL = (
    _CHAIN + _SCORED + "\nSELECT path, row_index, Food FROM scored WHERE contains(lower(Food), 'fried')"
)

PROMOTE_HEADER_SQL = (
    "WITH" + _CURRENT + "," + _HEADERS
    + """
SELECT c.path, c.table_index, c.row_index, """
    + ", ".join(f"c.cells[nullif(h.{_pos(n)}, 0)] AS {_col(n)}" for n in REQUIRED)
    + """
FROM cur c JOIN hdr h ON c.path = h.path AND c.table_index = h.table_index
WHERE c.row_index > 0"""
)

MALFORMED_MEASURE_CELLS_SQL = (
    "WITH" + _CURRENT + "," + _HEADERS
    + ",\nh0 AS (SELECT * FROM hdr WHERE table_index = 0 AND NOT missing AND NOT duplicated)\n"
    + "\nUNION ALL\n".join(
        f"""SELECT c.path, c.row_index, '{m}' AS measure, coalesce(c.cells[h.{_pos(m)}], '') AS raw
FROM cur c JOIN h0 h ON c.path = h.path
WHERE c.table_index = 0 AND c.row_index > 0 AND len(c.cells) >= h.{_pos(m)}
  AND NOT {_is_measure(_strip(f'c.cells[h.{_pos(m)}]'))}"""
        for m, _ in MEASURES
    )
)

_REQ_LIST = "[" + ", ".join(f"'{n}'" for n in REQUIRED) + "]"

HEADER_VARIANTS_SQL = (
    "WITH" + _CURRENT + "," + _HEADERS
    + f"""
SELECT header, count(DISTINCT path) AS tables,
  (list_bool_and(list_transform({_REQ_LIST}, lambda n: len(list_filter(header, lambda h: h = n)) = 1))
     AND len(list_distinct(header)) = len(header)) AS complete,
  list_filter({_REQ_LIST}, lambda n: NOT list_contains(header, n)) AS missing,
  list_filter(header, lambda h: NOT list_contains({_REQ_LIST}, h)) AS extra
FROM hdr WHERE table_index = 0 GROUP BY header"""
)

EXTRACTION_REVISIONS_SQL = """
WITH r AS (SELECT DISTINCT path, table_index, row_index, cells, extracted_at FROM row_extracts),
t AS (
  SELECT path, extracted_at, row_number() OVER (PARTITION BY path ORDER BY extracted_at DESC) AS k
  FROM (SELECT DISTINCT path, extracted_at FROM r)
),
v AS (
  SELECT path, max(extracted_at) FILTER (WHERE k = 1) AS new_at, max(extracted_at) FILTER (WHERE k = 2) AS old_at
  FROM t GROUP BY path HAVING count(*) >= 2
),
n AS (SELECT r.*, v.old_at, v.new_at FROM r JOIN v ON r.path = v.path AND r.extracted_at = v.new_at),
o AS (SELECT r.*, v.old_at, v.new_at FROM r JOIN v ON r.path = v.path AND r.extracted_at = v.old_at),
j AS (
  SELECT coalesce(n.path, o.path) AS path, coalesce(n.table_index, o.table_index) AS table_index,
         coalesce(n.row_index, o.row_index) AS row_index,
         CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed'
              WHEN o.cells IS DISTINCT FROM n.cells THEN 'changed' END AS change,
         coalesce(n.old_at, o.old_at) AS old_extracted_at, coalesce(n.new_at, o.new_at) AS new_extracted_at,
         o.cells AS old_cells, n.cells AS new_cells
  FROM n FULL OUTER JOIN o ON n.path = o.path AND n.table_index = o.table_index AND n.row_index = o.row_index
)
SELECT * FROM j WHERE change IS NOT NULL"""
