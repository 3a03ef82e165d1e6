"""Reference SQL (DuckDB dialect) stating what the survey jobs return.

Each constant is a complete query over the tables registered as views under
their own names (``survey_raw``, ``column_spec``, ``null_tokens``,
``binary_codes``).  The tests run them in DuckDB and compare with the Spark
jobs.  They restate the rules independently: cells are typed in long form,
joined to ``column_spec``, and pivoted back.
"""

# Unicode white space that cleaning strips at both ends of a cell (RE2 syntax).
_WS = r"\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

KEPT = (
    "Gender, Age, Height, Weight, family_history_with_overweight, FAVC, FCVC, NCP, CAEC, "
    "SMOKE, CH2O, SCC, FAF, TUE, CALC, MTRANS, NObeyesdad"
)
SURVEY = KEPT + ", mixed_type_col"

# Each record once, every kept cell typed; ends with the CTE ``typed``.
TYPED_RECORDS_CTE = f"""
WITH records AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY source_file, line_no) AS rn_
    FROM survey_raw)
  WHERE rn_ = 1
),
cells AS (
  UNPIVOT (SELECT record_id, {KEPT} FROM records) ON {KEPT} INTO NAME column_name VALUE raw
),
stripped AS (
  SELECT c.record_id, c.column_name, s.role, s.min_value, s.max_value,
         regexp_replace(c.raw, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS t
  FROM cells c JOIN column_spec s USING (column_name)
  WHERE c.raw NOT IN (SELECT token FROM null_tokens WHERE stage = 'scan')
),
judged AS (
  SELECT record_id, column_name,
    CASE WHEN role = 'numeric' AND regexp_full_match(t, '{_NUMBER}')
              AND TRY_CAST(t AS DOUBLE) BETWEEN min_value AND max_value
         THEN TRY_CAST(t AS DOUBLE) END AS num,
    CASE WHEN role = 'binary' THEN (SELECT b.code FROM binary_codes b WHERE b.token = lower(t)) END AS code,
    CASE WHEN role = 'text' AND lower(t) NOT IN (SELECT token FROM null_tokens WHERE stage = 'sentinel')
         THEN lower(t) END AS txt
  FROM stripped
),
typed AS (
  SELECT r.record_id, r.source_file, r.line_no, r.site_code, r.answered_at, r.received_at,
    max(j.txt) FILTER (WHERE j.column_name = 'Gender') AS Gender,
    max(j.num) FILTER (WHERE j.column_name = 'Age') AS Age,
    max(j.num) FILTER (WHERE j.column_name = 'Height') AS Height,
    max(j.num) FILTER (WHERE j.column_name = 'Weight') AS Weight,
    max(j.code) FILTER (WHERE j.column_name = 'family_history_with_overweight') AS family_history_with_overweight,
    max(j.code) FILTER (WHERE j.column_name = 'FAVC') AS FAVC,
    max(j.num) FILTER (WHERE j.column_name = 'FCVC') AS FCVC,
    max(j.num) FILTER (WHERE j.column_name = 'NCP') AS NCP,
    max(j.txt) FILTER (WHERE j.column_name = 'CAEC') AS CAEC,
    max(j.code) FILTER (WHERE j.column_name = 'SMOKE') AS SMOKE,
    max(j.num) FILTER (WHERE j.column_name = 'CH2O') AS CH2O,
    max(j.code) FILTER (WHERE j.column_name = 'SCC') AS SCC,
    max(j.num) FILTER (WHERE j.column_name = 'FAF') AS FAF,
    max(j.num) FILTER (WHERE j.column_name = 'TUE') AS TUE,
    max(j.txt) FILTER (WHERE j.column_name = 'CALC') AS CALC,
    max(j.txt) FILTER (WHERE j.column_name = 'MTRANS') AS MTRANS,
    max(j.txt) FILTER (WHERE j.column_name = 'NObeyesdad') AS NObeyesdad
  FROM records r LEFT JOIN judged j USING (record_id)
  GROUP BY ALL
)"""


def _mode(c: str) -> str:
    return f"(SELECT {c} FROM typed WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"


_MEDIAN_COLS = ("Age", "Height", "Weight", "FCVC", "NCP", "CH2O", "FAF", "TUE")
_KEPT_LIST = [c.strip() for c in KEPT.split(",")]

# Typed records, the fill values, the filled records and the clean rows.
CLEAN_ROWS_CTE = (
    TYPED_RECORDS_CTE
    + ",\nfills AS (\n  SELECT\n"
    + ",\n".join(
        f"    (SELECT median({c}) FROM typed) AS {c}" if c in _MEDIAN_COLS else f"    {_mode(c)} AS {c}"
        for c in _KEPT_LIST
    )
    + "\n),\nfilled AS (\n  SELECT t.record_id, t.source_file, t.line_no, t.site_code, t.received_at,\n"
    + ",\n".join(f"    coalesce(t.{c}, f.{c}) AS {c}" for c in _KEPT_LIST)
    + "\n  FROM typed t CROSS JOIN fills f\n),\n"
    + f"""clean AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY {KEPT} ORDER BY source_file, line_no) AS rn_ FROM filled)
  WHERE rn_ = 1
)"""
)

TYPED_SURVEY_SQL = TYPED_RECORDS_CTE + f"\nSELECT record_id, {KEPT} FROM typed"

FILL_VALUES_SQL = CLEAN_ROWS_CTE + "\nSELECT * FROM fills"

CLEAN_SURVEY_SQL = CLEAN_ROWS_CTE + f"\nSELECT record_id, {KEPT} FROM clean"

COUNT_DUPLICATES_SQL = CLEAN_ROWS_CTE + f"""
SELECT count(*)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT {KEPT} FROM filled))::BIGINT AS distinct_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {KEPT} FROM filled)))::BIGINT AS duplicates
FROM filled"""

COLUMN_MEDIANS_SQL = TYPED_RECORDS_CTE + """
SELECT column_name, median(value) AS median, count(value)::BIGINT AS non_null
FROM (UNPIVOT (SELECT Age, Height, Weight, FCVC, NCP, CH2O, FAF, TUE FROM typed)
      ON Age, Height, Weight, FCVC, NCP, CH2O, FAF, TUE INTO NAME column_name VALUE value)
GROUP BY column_name"""

COLUMN_MODES_SQL = TYPED_RECORDS_CTE + """,
vals AS (
  UNPIVOT (SELECT CAST(family_history_with_overweight AS VARCHAR) AS family_history_with_overweight,
                  CAST(FAVC AS VARCHAR) AS FAVC, CAST(SMOKE AS VARCHAR) AS SMOKE, CAST(SCC AS VARCHAR) AS SCC,
                  Gender, CAEC, CALC, MTRANS, NObeyesdad FROM typed)
  ON family_history_with_overweight, FAVC, SMOKE, SCC, Gender, CAEC, CALC, MTRANS, NObeyesdad
  INTO NAME column_name VALUE value
),
counted AS (
  SELECT column_name, value, count(*) AS n,
         row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS rk
  FROM vals GROUP BY column_name, value
)
SELECT column_name, value AS mode, n::BIGINT AS frequency FROM counted WHERE rk = 1"""

DROP_DUPLICATES_SQL = f"""
SELECT * EXCLUDE (rn_) FROM (
  SELECT record_id, source_file, line_no, {SURVEY},
         row_number() OVER (PARTITION BY {SURVEY} ORDER BY source_file, line_no) AS rn_
  FROM survey_raw)
WHERE rn_ = 1"""

REPLAYED_RECORDS_SQL = """
SELECT source_file, count(*)::BIGINT AS lines, count(DISTINCT record_id)::BIGINT AS distinct_records,
       (count(*) - count(DISTINCT record_id))::BIGINT AS replayed_lines
FROM survey_raw GROUP BY source_file"""

_SERIAL = " || ".join(
    f"coalesce(CAST(octet_length(encode({c})) AS VARCHAR) || ':' || {c}, '~')"
    for c in [c.strip() for c in SURVEY.split(",")]
)

TABLE_FINGERPRINT_SQL = f"""
WITH s AS (SELECT {_SERIAL} AS serial FROM survey_raw)
SELECT count(*)::BIGINT AS rows,
       coalesce(sum(octet_length(encode(serial))), 0)::BIGINT AS bytes,
       CAST(coalesce(sum(CAST(('0x' || substr(md5(serial), 1, 15))::BIGINT AS HUGEINT)), 0) AS DECIMAL(38,0)) AS digest
FROM s"""

FILE_FINGERPRINTS_SQL = f"""
WITH s AS (SELECT source_file, {_SERIAL} AS serial FROM survey_raw)
SELECT source_file, count(*)::BIGINT AS rows,
       coalesce(sum(octet_length(encode(serial))), 0)::BIGINT AS bytes,
       CAST(coalesce(sum(CAST(('0x' || substr(md5(serial), 1, 15))::BIGINT AS HUGEINT)), 0) AS DECIMAL(38,0)) AS digest
FROM s GROUP BY source_file"""

_NUMERIC = "Age, Height, Weight, FCVC, NCP, CH2O, FAF, TUE"
_TEXT = "Gender, CAEC, CALC, MTRANS, NObeyesdad"
_BINARY = "family_history_with_overweight, FAVC, SMOKE, SCC"
_BINARY_AS_TEXT = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _BINARY.split(", "))

TABLE_SHAPE_SQL = CLEAN_ROWS_CTE + """
SELECT 'raw' AS stage, (SELECT count(*) FROM survey_raw)::BIGINT AS rows, 24 AS columns
UNION ALL
SELECT 'clean' AS stage, (SELECT count(*) FROM clean)::BIGINT AS rows, 17 AS columns"""

MASK_OUT_OF_RANGE_SQL = TYPED_RECORDS_CTE + f"\nSELECT record_id, {_NUMERIC} FROM typed"

NULL_COUNTS_SQL = CLEAN_ROWS_CTE + f"""
SELECT column_name, 'typed' AS stage, nulls::BIGINT AS nulls
FROM (UNPIVOT (SELECT {", ".join(f"count(*) - count({c}) AS {c}" for c in _KEPT_LIST)} FROM typed)
      ON {KEPT} INTO NAME column_name VALUE nulls)
UNION ALL
SELECT column_name, 'clean' AS stage, nulls::BIGINT AS nulls
FROM (UNPIVOT (SELECT {", ".join(f"count(*) - count({c}) AS {c}" for c in _KEPT_LIST)} FROM clean)
      ON {KEPT} INTO NAME column_name VALUE nulls)"""

DESCRIBE_NUMERIC_SQL = CLEAN_ROWS_CTE + f""",
vals AS (UNPIVOT (SELECT {_NUMERIC} FROM clean) ON {_NUMERIC} INTO NAME column_name VALUE value)
SELECT column_name, count(value)::BIGINT AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM vals GROUP BY column_name"""


def _describe_categories(select: str, names: str) -> str:
    return CLEAN_ROWS_CTE + f""",
vals AS (UNPIVOT (SELECT {select} FROM clean) ON {names} INTO NAME column_name VALUE value),
counted AS (
  SELECT column_name, value, count(*) AS n,
         row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS rk
  FROM vals GROUP BY column_name, value
)
SELECT column_name, sum(n)::BIGINT AS count, count(*)::BIGINT AS unique,
       max(value) FILTER (WHERE rk = 1) AS top, max(n) FILTER (WHERE rk = 1)::BIGINT AS freq
FROM counted GROUP BY column_name"""


DESCRIBE_TEXT_SQL = _describe_categories(_TEXT, _TEXT)

DESCRIBE_BINARY_SQL = _describe_categories(_BINARY_AS_TEXT, _BINARY)

CATEGORY_FREQUENCIES_SQL = CLEAN_ROWS_CTE + f""",
vals AS (UNPIVOT (SELECT {_BINARY_AS_TEXT}, {_TEXT} FROM clean) ON {_BINARY}, {_TEXT}
         INTO NAME column_name VALUE value),
counted AS (SELECT column_name, value, count(*) AS n FROM vals GROUP BY column_name, value)
SELECT column_name, value, n::BIGINT AS count, n / sum(n) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value)::INTEGER AS rank
FROM counted"""

ROW_COMPLETENESS_SQL = TYPED_RECORDS_CTE + f""",
per AS (SELECT {" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _KEPT_LIST)} AS null_cells FROM typed)
SELECT null_cells::INTEGER AS null_cells, count(*)::BIGINT AS records,
       count(*) / sum(count(*)) OVER () AS share
FROM per GROUP BY null_cells"""

ARRIVAL_LAG_SUMMARY_SQL = f"""
WITH records AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY source_file, line_no) AS rn_ FROM survey_raw)
  WHERE rn_ = 1
),
lags AS (
  SELECT upper(regexp_replace(site_code, '^[{_WS}]+|[{_WS}]+$', '', 'g')) AS site,
         (epoch_us(received_at) - epoch_us(answered_at)) / 3600000000.0 AS lag
  FROM records
)
SELECT site, count(*)::BIGINT AS records, count(lag)::BIGINT AS with_lag,
       (count(*) FILTER (WHERE lag > 48))::BIGINT AS late, (count(*) FILTER (WHERE lag < 0))::BIGINT AS early,
       median(lag) AS median_lag_hours, max(lag) AS max_lag_hours
FROM lags GROUP BY site"""

_NUMERIC_LIST = [c.strip() for c in _NUMERIC.split(",")]
_TEXT_LIST = [c.strip() for c in _TEXT.split(",")]
_BINARY_LIST = [c.strip() for c in _BINARY.split(",")]
_SURVEY_LIST = [c.strip() for c in SURVEY.split(",")]
_SCAN = "(SELECT token FROM null_tokens WHERE stage = 'scan')"
_SENTINEL = "(SELECT token FROM null_tokens WHERE stage = 'sentinel')"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _pivot(source: str, value: str, names: list[str]) -> str:
    return ",\n".join(f"    max({value}) FILTER (WHERE {source}.column_name = '{c}') AS {c}" for c in names)


# Every kept cell of each record with its stripped text and the first issue typing finds.
CELL_ISSUES_CTE = TYPED_RECORDS_CTE + f""",
all_cells AS (
  SELECT * FROM (SELECT record_id, {KEPT} FROM records)
  UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({KEPT}))
),
trimmed AS (
  SELECT a.record_id, a.column_name, a.raw, s.role, s.min_value, s.max_value,
         CASE WHEN a.raw IN {_SCAN} THEN NULL ELSE {_strip("a.raw")} END AS t
  FROM all_cells a JOIN column_spec s USING (column_name)
),
cell_issues AS (
  SELECT record_id, column_name, raw, role,
    CASE WHEN t IS NULL THEN 'scan_missing'
         WHEN lower(t) IN {_SENTINEL} THEN 'sentinel'
         WHEN role = 'numeric' AND NOT coalesce(regexp_full_match(t, '{_NUMBER}')
              AND isfinite(TRY_CAST(t AS DOUBLE)), false) THEN 'unparsable'
         WHEN role = 'binary' AND lower(t) NOT IN (SELECT token FROM binary_codes) THEN 'not_yes_no'
         WHEN role = 'numeric' AND NOT (TRY_CAST(t AS DOUBLE) BETWEEN min_value AND max_value) THEN 'out_of_range'
         ELSE 'valid' END AS issue,
    CASE WHEN role = 'numeric' AND regexp_full_match(t, '{_NUMBER}') AND isfinite(TRY_CAST(t AS DOUBLE))
         THEN TRY_CAST(t AS DOUBLE) END AS parsed,
    lower(t) AS normalised
  FROM trimmed
)"""

COERCE_NUMERIC_SQL = CELL_ISSUES_CTE + f"""
SELECT r.record_id,
{_pivot("c", "c.parsed", _NUMERIC_LIST)}
FROM records r LEFT JOIN cell_issues c USING (record_id)
GROUP BY r.record_id"""

NORMALIZE_TEXT_SQL = CELL_ISSUES_CTE + f"""
SELECT r.record_id,
{_pivot("c", "c.normalised", _TEXT_LIST)}
FROM records r LEFT JOIN cell_issues c USING (record_id)
GROUP BY r.record_id"""

SENTINELS_TO_NULL_SQL = TYPED_RECORDS_CTE + f"\nSELECT record_id, {_TEXT} FROM typed"

ENCODE_BINARY_SQL = TYPED_RECORDS_CTE + f"\nSELECT record_id, {_BINARY} FROM typed"

SELECT_COLUMN_GROUP_SQL = f"SELECT record_id, {_NUMERIC} FROM survey_raw"

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (mixed_type_col) FROM survey_raw"

_SCAN_NULLED = ", ".join(f"CASE WHEN {c} IN {_SCAN} THEN NULL ELSE {c} END AS {c}" for c in _SURVEY_LIST)

CSV_SCAN_SQL = f"""
SELECT record_id, source_file, line_no, site_code, answered_at, received_at, {_SCAN_NULLED}
FROM survey_raw"""

INGEST_SURVEY_FILES_SQL = f"""
SELECT DISTINCT record_id, source_file, line_no, site_code, answered_at, received_at, {_SCAN_NULLED}
FROM survey_raw"""

HEAD_ROWS_SQL = f"""
SELECT DISTINCT record_id, source_file, line_no, site_code, answered_at, received_at, {_SCAN_NULLED}
FROM survey_raw
ORDER BY source_file, line_no
LIMIT 5"""

IMPUTE_MEDIAN_SQL = CLEAN_ROWS_CTE + f"""
SELECT record_id, {", ".join(f"{c}" for c in _NUMERIC_LIST)} FROM filled"""

IMPUTE_MODE_TEXT_SQL = CLEAN_ROWS_CTE + f"\nSELECT record_id, {_TEXT} FROM filled"

IMPUTE_MODE_BINARY_SQL = CLEAN_ROWS_CTE + f"\nSELECT record_id, {_BINARY} FROM filled"


def _mode_of(c: str, source: str) -> str:
    return f"(SELECT {c} FROM {source} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"


APPLY_SAVED_FILLS_SQL = TYPED_RECORDS_CTE + """,
old AS (SELECT * FROM typed WHERE received_at < TIMESTAMP '2026-01-01 00:00:00'),
saved AS (
  SELECT
""" + ",\n".join(
    f"    (SELECT median({c}) FROM old) AS {c}" if c in _MEDIAN_COLS else f"    {_mode_of(c, 'old')} AS {c}"
    for c in _KEPT_LIST
) + """
)
SELECT t.record_id,
""" + ",\n".join(f"    coalesce(t.{c}, s.{c}) AS {c}" for c in _KEPT_LIST) + """
FROM typed t CROSS JOIN saved s
WHERE t.received_at >= TIMESTAMP '2026-01-01 00:00:00'"""

_TYPES = {c: "double" for c in _NUMERIC_LIST}
_TYPES.update({c: "bigint" for c in _BINARY_LIST})
_TYPES.update({c: "string" for c in _TEXT_LIST})

COLUMN_INFO_SQL = TYPED_RECORDS_CTE + """,
counts AS (
  UNPIVOT (SELECT count(record_id) AS record_id, """ + ", ".join(f"count({c}) AS {c}" for c in _KEPT_LIST) + """ FROM typed)
  ON record_id, """ + KEPT + """ INTO NAME column_name VALUE non_null
),
meta AS (
  SELECT * FROM (VALUES """ + ", ".join(
    f"({i + 1}, '{c}', '{t}')" for i, (c, t) in enumerate([("record_id", "bigint")] + [(c, _TYPES[c]) for c in _KEPT_LIST])
) + """) AS m(position, column_name, data_type)
)
SELECT m.position::INTEGER AS position, m.column_name, m.data_type, c.non_null::BIGINT AS non_null
FROM meta m JOIN counts c USING (column_name)"""

_RAW_TYPES = [
    ("record_id", "bigint"), ("source_file", "string"), ("line_no", "bigint"), ("site_code", "string"),
    ("answered_at", "timestamp"), ("received_at", "timestamp"),
] + [(c, "string") for c in _SURVEY_LIST]

RAW_SURVEY_OVERVIEW_SQL = f"""
WITH nulled AS (
  SELECT record_id, source_file, line_no, site_code, answered_at, received_at, {_SCAN_NULLED} FROM survey_raw
),
counts AS (
  UNPIVOT (SELECT {", ".join(f"count({c}) AS {c}" for c, _ in _RAW_TYPES)} FROM nulled)
  ON {", ".join(c for c, _ in _RAW_TYPES)} INTO NAME column_name VALUE non_null
),
meta AS (
  SELECT * FROM (VALUES {", ".join(f"({i + 1}, '{c}', '{t}')" for i, (c, t) in enumerate(_RAW_TYPES))})
    AS m(position, column_name, data_type)
)
SELECT m.position::INTEGER AS position, m.column_name, m.data_type, c.non_null::BIGINT AS non_null,
       (SELECT count(*) FROM survey_raw)::BIGINT AS total_rows, {len(_RAW_TYPES)} AS total_columns
FROM meta m JOIN counts c USING (column_name)"""

CELL_ISSUE_COUNTS_SQL = CELL_ISSUES_CTE + """
SELECT column_name, issue, count(*)::BIGINT AS cells FROM cell_issues GROUP BY column_name, issue"""

QUARANTINE_INVALID_CELLS_SQL = CELL_ISSUES_CTE + """
SELECT c.record_id, c.column_name, r.source_file, r.line_no, c.raw AS raw_value, c.issue
FROM cell_issues c JOIN records r USING (record_id)
WHERE c.issue IN ('sentinel', 'unparsable', 'not_yes_no', 'out_of_range')"""

NUMERIC_PARSE_FAILURES_SQL = CELL_ISSUES_CTE + """,
counted AS (
  SELECT column_name, raw AS raw_value, count(*) AS cells,
         row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw) AS rank
  FROM cell_issues WHERE role = 'numeric' AND issue IN ('sentinel', 'unparsable')
  GROUP BY column_name, raw
)
SELECT column_name, rank::INTEGER AS rank, raw_value, cells::BIGINT AS cells FROM counted WHERE rank <= 10"""

RANGE_VIOLATION_SUMMARY_SQL = CELL_ISSUES_CTE + """
SELECT c.column_name, count(c.parsed)::BIGINT AS parsed,
       (count(*) FILTER (WHERE c.parsed < s.min_value))::BIGINT AS below,
       (count(*) FILTER (WHERE c.parsed > s.max_value))::BIGINT AS above,
       min(c.parsed) FILTER (WHERE c.parsed < s.min_value) AS lowest_below,
       max(c.parsed) FILTER (WHERE c.parsed > s.max_value) AS highest_above
FROM cell_issues c JOIN column_spec s USING (column_name)
WHERE c.role = 'numeric'
GROUP BY c.column_name"""

TEXT_VARIANT_COLLISIONS_SQL = CELL_ISSUES_CTE + f""",
spellings AS (
  SELECT column_name, normalised, raw, count(*) AS n
  FROM cell_issues
  WHERE role IN ('text', 'binary') AND normalised IS NOT NULL AND normalised NOT IN {_SENTINEL}
  GROUP BY column_name, normalised, raw
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name, normalised ORDER BY n DESC, raw) AS rk FROM spellings
)
SELECT column_name, normalised, count(*)::BIGINT AS variants, sum(n)::BIGINT AS cells,
       max(raw) FILTER (WHERE rk = 1) AS most_common_raw
FROM ranked GROUP BY column_name, normalised"""

QUALITY_BY_SOURCE_FILE_SQL = CELL_ISSUES_CTE + """
SELECT r.source_file, count(DISTINCT r.record_id)::BIGINT AS records,
       (count(DISTINCT r.record_id) * 17)::BIGINT AS cells,
       (count(*) FILTER (WHERE c.issue = 'scan_missing'))::BIGINT AS missing,
       (count(*) FILTER (WHERE c.issue IN ('sentinel', 'unparsable', 'not_yes_no', 'out_of_range')))::BIGINT AS invalid,
       (count(*) FILTER (WHERE c.issue <> 'valid')) / (count(DISTINCT r.record_id) * 17) AS bad_share
FROM cell_issues c JOIN records r USING (record_id)
GROUP BY r.source_file"""

DUPLICATE_COUNTS_BY_STAGE_SQL = CLEAN_ROWS_CTE + f"""
SELECT 'raw' AS stage, (SELECT count(*) FROM records)::BIGINT AS records,
       ((SELECT count(*) FROM records) - (SELECT count(*) FROM (SELECT DISTINCT {SURVEY} FROM records)))::BIGINT AS duplicates
UNION ALL
SELECT 'dropped', (SELECT count(*) FROM records)::BIGINT,
       ((SELECT count(*) FROM records) - (SELECT count(*) FROM (SELECT DISTINCT {KEPT} FROM records)))::BIGINT
UNION ALL
SELECT 'typed', (SELECT count(*) FROM typed)::BIGINT,
       ((SELECT count(*) FROM typed) - (SELECT count(*) FROM (SELECT DISTINCT {KEPT} FROM typed)))::BIGINT
UNION ALL
SELECT 'filled', (SELECT count(*) FROM filled)::BIGINT,
       ((SELECT count(*) FROM filled) - (SELECT count(*) FROM (SELECT DISTINCT {KEPT} FROM filled)))::BIGINT"""

DUPLICATE_GROUPS_SQL = CLEAN_ROWS_CTE + f""",
grouped AS (
  SELECT *, count(*) OVER (PARTITION BY {KEPT}) AS size,
         first_value(record_id) OVER (PARTITION BY {KEPT} ORDER BY source_file, line_no) AS kept_record_id
  FROM filled
)
SELECT kept_record_id, max(size)::BIGINT AS size,
       list(record_id ORDER BY record_id) FILTER (WHERE record_id <> kept_record_id) AS removed_record_ids
FROM grouped WHERE size >= 2 GROUP BY kept_record_id"""

PROFILE_BY_SITE_SQL = CLEAN_ROWS_CTE + f""",
vals AS (
  SELECT * FROM (SELECT upper({_strip("site_code")}) AS site, {_NUMERIC} FROM clean)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_NUMERIC}))
)
SELECT site, column_name, count(*)::BIGINT AS count, avg(value) AS mean,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
FROM vals GROUP BY site, column_name"""

DESCRIBE_NUMERIC_BY_LEVEL_SQL = CLEAN_ROWS_CTE + f""",
vals AS (
  SELECT * FROM (SELECT NObeyesdad, {_NUMERIC} FROM clean) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_NUMERIC}))
)
SELECT NObeyesdad, column_name, count(*)::BIGINT AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, median(value) AS median
FROM vals GROUP BY NObeyesdad, column_name"""

_CROSS = [c for c in _BINARY_LIST + _TEXT_LIST if c != "NObeyesdad"]

LEVEL_BY_GENDER_CROSSTAB_SQL = CLEAN_ROWS_CTE + f""",
vals AS (
  UNPIVOT (SELECT NObeyesdad, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _CROSS)} FROM clean)
  ON {", ".join(_CROSS)} INTO NAME column_name VALUE value
),
counted AS (SELECT column_name, value, NObeyesdad, count(*) AS n FROM vals GROUP BY ALL)
SELECT column_name, value, NObeyesdad, n::BIGINT AS rows,
       n / sum(n) OVER (PARTITION BY column_name, value) AS share_of_value
FROM counted"""

NUMERIC_CORRELATIONS_SQL = CLEAN_ROWS_CTE + "\n" + "\nUNION ALL\n".join(
    (
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
        + (
            f"CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 THEN 1.0 END"
            if a == b
            else f"CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN corr({a}, {b}) END"
        )
        + " AS correlation FROM clean"
    )
    for a in _NUMERIC_LIST
    for b in _NUMERIC_LIST
)


def _histogram(c: str) -> str:
    lo = f"(SELECT min_value FROM column_spec WHERE column_name = '{c}')"
    hi = f"(SELECT max_value FROM column_spec WHERE column_name = '{c}')"
    width = f"(({hi} - {lo}) / 10.0)"
    b = " + ".join(f"CAST({c} >= {lo} + {k} * {width} AS INTEGER)" for k in range(1, 10))
    return f"SELECT '{c}' AS column_name, {b} AS bin FROM clean WHERE {c} IS NOT NULL"


NUMERIC_HISTOGRAMS_SQL = CLEAN_ROWS_CTE + ",\nbinned AS (\n" + "\nUNION ALL\n".join(_histogram(c) for c in _NUMERIC_LIST) + """
),
grid AS (
  SELECT s.column_name, b.bin::INTEGER AS bin,
         s.min_value + b.bin * ((s.max_value - s.min_value) / 10.0) AS bin_low,
         CASE WHEN b.bin = 9 THEN s.max_value ELSE s.min_value + (b.bin + 1) * ((s.max_value - s.min_value) / 10.0) END AS bin_high
  FROM column_spec s CROSS JOIN (SELECT range AS bin FROM range(10)) b
  WHERE s.role = 'numeric'
)
SELECT g.column_name, g.bin, g.bin_low, g.bin_high, count(x.bin)::BIGINT AS rows
FROM grid g LEFT JOIN binned x ON x.column_name = g.column_name AND x.bin = g.bin
GROUP BY g.column_name, g.bin, g.bin_low, g.bin_high"""


def _orig_clean(c: str) -> str:
    if c in _TEXT_LIST:
        return f"lower(o.{c})"
    if c in _BINARY_LIST:
        return f"(SELECT b.code FROM binary_codes b WHERE b.token = lower(o.{c}))"
    return f"o.{c}"


def _same(a: str, b: str, c: str) -> str:
    return f"abs({a} - {b}) <= 1e-9" if c in _NUMERIC_LIST else f"{a} = {b}"


REPAIR_ACCURACY_SQL = CLEAN_ROWS_CTE + ",\njoined AS (\n  SELECT t.*, " + ", ".join(
    f"{_orig_clean(c)} AS o_{c}" for c in _KEPT_LIST
) + "\n  FROM typed t JOIN survey_original o USING (record_id)\n)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS records,
       (count(*) FILTER (WHERE j.{c} IS NOT NULL AND {_same(f"j.{c}", f"j.o_{c}", c)}))::BIGINT AS kept,
       (count(*) FILTER (WHERE j.{c} IS NULL))::BIGINT AS filled,
       (count(*) FILTER (WHERE j.{c} IS NULL AND coalesce({_same(f"(SELECT {c} FROM fills)", f"j.o_{c}", c)}, false)))::BIGINT AS filled_right,
       (count(*) FILTER (WHERE j.{c} IS NOT NULL AND NOT coalesce({_same(f"j.{c}", f"j.o_{c}", c)}, false)))::BIGINT AS wrong,
       (count(*) FILTER (WHERE j.{c} IS NOT NULL AND {_same(f"j.{c}", f"j.o_{c}", c)})
        + count(*) FILTER (WHERE j.{c} IS NULL AND coalesce({_same(f"(SELECT {c} FROM fills)", f"j.o_{c}", c)}, false)))
        / count(*) AS accuracy
FROM joined j"""
    for c in _KEPT_LIST
)


def _exact(c: str) -> str:
    if c in _NUMERIC_LIST:
        raw = f"r.{c}"
        parsed = (
            f"CASE WHEN {raw} NOT IN {_SCAN} AND regexp_full_match({raw}, '{_NUMBER}') "
            f"AND isfinite(TRY_CAST({raw} AS DOUBLE)) THEN TRY_CAST({raw} AS DOUBLE) END"
        )
        return (
            f"({raw} = {_strip(raw)} AND NOT starts_with({raw}, '+') AND NOT starts_with({raw}, '-') "
            f"AND NOT regexp_matches({raw}, '^0[0-9]') AND {parsed} = o.{c})"
        )
    return f"(r.{c} = o.{c})"


INJECTED_DIRT_RATE_SQL = TYPED_RECORDS_CTE + ",\nclassed AS (\n" + "\nUNION ALL\n".join(
    f"""  SELECT '{c}' AS column_name,
    CASE WHEN coalesce({_exact(c)}, false) THEN 'exact'
         WHEN coalesce({_same(f"t.{c}", _orig_clean(c), c)}, false) THEN 'cosmetic'
         ELSE 'damaged' END AS class
  FROM records r JOIN survey_original o USING (record_id) JOIN typed t USING (record_id)"""
    for c in _KEPT_LIST
) + """
)
SELECT column_name, class, count(*)::BIGINT AS cells FROM classed GROUP BY column_name, class"""

VALIDATE_CLEAN_OUTPUT_SQL = CLEAN_ROWS_CTE + f"""
SELECT check_name, failed::BIGINT AS failed, failed = 0 AS passed FROM (
  SELECT 'no_nulls' AS check_name, count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in _KEPT_LIST)}) AS failed FROM clean
  UNION ALL
  SELECT 'in_range', count(*) FILTER (WHERE {" OR ".join(
    f"{c} NOT BETWEEN (SELECT min_value FROM column_spec WHERE column_name = '{c}') "
    f"AND (SELECT max_value FROM column_spec WHERE column_name = '{c}')" for c in _NUMERIC_LIST)}) FROM clean
  UNION ALL
  SELECT 'binary_codes', count(*) FILTER (WHERE {" OR ".join(f"{c} NOT IN (SELECT code FROM binary_codes)" for c in _BINARY_LIST)}) FROM clean
  UNION ALL
  SELECT 'no_duplicates', (SELECT count(*) FROM clean) - (SELECT count(*) FROM (SELECT DISTINCT {KEPT} FROM clean))
  UNION ALL
  SELECT 'text_normalised', count(*) FILTER (WHERE {" OR ".join(f"({c} <> {_strip(c)} OR {c} <> lower({c}))" for c in _TEXT_LIST)}) FROM clean
  UNION ALL
  SELECT 'dropped_absent', 0
  UNION ALL
  SELECT 'columns_present', 0
)"""

STREAM_INGEST_SURVEY_SQL = INGEST_SURVEY_FILES_SQL

STREAM_TYPED_SURVEY_SQL = TYPED_RECORDS_CTE + f"\nSELECT record_id, site_code, received_at, {KEPT} FROM typed"

STREAM_LATE_RESPONSES_SQL = """
SELECT DISTINCT record_id, site_code, answered_at, received_at,
       (epoch_us(received_at) - epoch_us(answered_at)) / 3600000000.0 AS delay_hours
FROM survey_raw
WHERE (epoch_us(received_at) - epoch_us(answered_at)) / 3600000000.0 > 48"""

STREAM_DAILY_QUALITY_SQL = TYPED_RECORDS_CTE + f"""
SELECT CAST(answered_at AS DATE) AS answer_day, column_name, count(*)::BIGINT AS records,
       (count(*) FILTER (WHERE value IS NULL))::BIGINT AS missing
FROM (SELECT * FROM (
        SELECT answered_at, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in _KEPT_LIST)}
        FROM typed WHERE answered_at IS NOT NULL)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({KEPT})))
GROUP BY answer_day, column_name"""

CSV_SINK_SQL = CLEAN_ROWS_CTE + f"\nSELECT {KEPT} FROM clean"

SPEC_VALIDATION_SQL = """
WITH raw_columns AS (SELECT column_name AS name FROM information_schema.columns WHERE table_name = 'survey_raw'),
problems AS (
  SELECT column_name, 'missing_column' AS problem FROM column_spec WHERE column_name NOT IN (SELECT name FROM raw_columns)
  UNION ALL SELECT column_name, 'bad_role' FROM column_spec WHERE role NOT IN ('numeric', 'binary', 'text', 'drop')
  UNION ALL SELECT column_name, 'missing_range' FROM column_spec
            WHERE role = 'numeric' AND (min_value IS NULL OR max_value IS NULL)
  UNION ALL SELECT column_name, 'empty_range' FROM column_spec WHERE role = 'numeric' AND min_value > max_value
  UNION ALL SELECT column_name, 'range_on_non_numeric' FROM column_spec
            WHERE role <> 'numeric' AND (min_value IS NOT NULL OR max_value IS NOT NULL)
  UNION ALL SELECT column_name, 'duplicate_column' FROM column_spec GROUP BY column_name HAVING count(*) > 1
  UNION ALL SELECT NULL, 'no_codes'
            WHERE EXISTS (SELECT 1 FROM column_spec WHERE role = 'binary') AND NOT EXISTS (SELECT 1 FROM binary_codes)
)
SELECT DISTINCT column_name, problem FROM problems"""

DISTINCT_SAMPLE_SQL = f"""
WITH nulled AS (SELECT source_file, line_no, {_SCAN_NULLED} FROM survey_raw),
cells AS (SELECT * FROM nulled UNPIVOT INCLUDE NULLS (value FOR column_name IN ({SURVEY}))),
firsts AS (
  SELECT column_name, value, source_file, line_no,
         row_number() OVER (PARTITION BY column_name, value ORDER BY source_file, line_no) AS rn
  FROM cells
),
ranked AS (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY source_file, line_no) AS rank
  FROM firsts WHERE rn = 1
)
SELECT column_name, rank::INTEGER AS rank, value FROM ranked WHERE rank <= 20"""

CLEANED_DISTINCT_SAMPLE_SQL = f"""
WITH lines AS (SELECT DISTINCT source_file, line_no, {KEPT} FROM survey_raw),
cells AS (SELECT * FROM lines UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({KEPT}))),
stripped AS (
  SELECT c.*, s.role, s.min_value, s.max_value,
         CASE WHEN raw NOT IN (SELECT token FROM null_tokens WHERE stage = 'scan')
              THEN regexp_replace(raw, '^[{_WS}]+|[{_WS}]+$', '', 'g') END AS t
  FROM cells c JOIN column_spec s USING (column_name)
),
typed AS (
  SELECT *,
    CASE WHEN role = 'numeric' AND regexp_full_match(t, '{_NUMBER}') AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE)
         WHEN role = 'binary' THEN (SELECT b.code FROM binary_codes b WHERE b.token = lower(t)) END AS number,
    CASE WHEN role = 'text' AND lower(t) NOT IN (SELECT token FROM null_tokens WHERE stage = 'sentinel') THEN lower(t) END AS text
  FROM stripped
),
stages AS (
  SELECT 'typed' AS stage, column_name, source_file, line_no, number, text FROM typed
  UNION ALL
  SELECT 'masked', column_name, source_file, line_no, CASE WHEN number BETWEEN min_value AND max_value THEN number END, text
  FROM typed WHERE role = 'numeric'
),
firsts AS (
  SELECT stage, column_name, number, text, min((source_file, line_no)) AS place FROM stages GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stage, column_name ORDER BY place) AS rank FROM firsts)
SELECT stage, column_name, rank::INTEGER AS rank, number, text FROM ranked WHERE rank <= 20"""


def _part_text(c: str) -> str:
    stripped = f"lower(regexp_replace({c}, '^[{_WS}]+|[{_WS}]+$', '', 'g'))"
    return (
        f"CASE WHEN {c} NOT IN (SELECT token FROM null_tokens WHERE stage = 'scan') AND {stripped} NOT IN "
        f"(SELECT token FROM null_tokens WHERE stage = 'sentinel') THEN {stripped} END AS {c}"
    )


_PART_TEXT = ["p_name", "p_brand", "p_type"]

CLEAN_PARTS_LIST_SQL = f"""
WITH typed AS (
  SELECT p_partkey, {", ".join(_part_text(c) for c in _PART_TEXT)},
         CASE WHEN p_size BETWEEN 1 AND 40 THEN p_size::DOUBLE END AS p_size
  FROM part
),
filled AS (
  SELECT p_partkey, {", ".join(f"coalesce({c}, {_mode(c)}) AS {c}" for c in _PART_TEXT)},
         coalesce(p_size, (SELECT median(p_size) FROM typed)) AS p_size
  FROM typed
)
SELECT min(p_partkey) AS p_partkey, p_name, p_brand, p_type, p_size FROM filled GROUP BY ALL"""

PROFILE_CLEAN_SURVEY_SQL = CLEAN_ROWS_CTE + f""",
nums AS (UNPIVOT (SELECT {_NUMERIC} FROM clean) ON {_NUMERIC} INTO NAME column_name VALUE value),
num_stats AS (
  SELECT column_name, count(value) AS count, avg(value) AS mean,
         CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
         quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
         max(value) AS max
  FROM nums GROUP BY column_name
),
cats AS (
  UNPIVOT (SELECT {_BINARY_AS_TEXT}, {_TEXT} FROM clean) ON {_BINARY}, {_TEXT} INTO NAME column_name VALUE value
),
counted AS (
  SELECT column_name, value, count(*) AS n,
         row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS rk
  FROM cats GROUP BY column_name, value
),
cat_stats AS (
  SELECT column_name, sum(n) AS count, count(*) AS uniq,
         max(value) FILTER (WHERE rk = 1) AS top, max(n) FILTER (WHERE rk = 1) AS freq
  FROM counted GROUP BY column_name
),
nulls AS (
  UNPIVOT (SELECT {", ".join(f"count(*) - count({c}) AS {c}" for c in _KEPT_LIST)} FROM clean)
  ON {KEPT} INTO NAME column_name VALUE nulls
)
SELECT s.column_name, s.role, coalesce(n.count, c.count, 0)::BIGINT AS count, nl.nulls::BIGINT AS nulls,
       n.mean, n.std, n.min, n.p25, n.p50, n.p75, n.max,
       CASE WHEN s.role = 'numeric' THEN NULL ELSE coalesce(c.uniq, 0) END::BIGINT AS unique,
       c.top, c.freq::BIGINT AS freq
FROM column_spec s
LEFT JOIN num_stats n USING (column_name)
LEFT JOIN cat_stats c USING (column_name)
JOIN nulls nl USING (column_name)
WHERE s.role <> 'drop'"""

NEAR_DUPLICATE_PAIRS_SQL = CLEAN_ROWS_CTE + f""",
pairs AS (
  SELECT a.NObeyesdad, a.record_id AS x, b.record_id AS y
  FROM clean a JOIN clean b
    ON {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _BINARY_LIST + _TEXT_LIST)}
   AND a.record_id < b.record_id
   AND {" AND ".join(f"abs(a.{c} - b.{c}) <= 0.01" for c in _NUMERIC_LIST)}
),
involved AS (
  SELECT NObeyesdad, count(DISTINCT id) AS n
  FROM (SELECT NObeyesdad, x AS id FROM pairs UNION ALL SELECT NObeyesdad, y FROM pairs)
  GROUP BY NObeyesdad
),
levels AS (SELECT DISTINCT NObeyesdad FROM clean)
SELECT l.NObeyesdad,
       coalesce((SELECT count(*) FROM pairs p WHERE p.NObeyesdad IS NOT DISTINCT FROM l.NObeyesdad), 0)::BIGINT AS pairs,
       coalesce(i.n, 0)::BIGINT AS rows_involved
FROM levels l LEFT JOIN involved i ON i.NObeyesdad IS NOT DISTINCT FROM l.NObeyesdad"""

FILL_VALUE_DRIFT_SQL = TYPED_RECORDS_CTE + f""",
monthly AS (SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, * FROM typed),
nums AS (UNPIVOT (SELECT month, {_NUMERIC} FROM monthly) ON {_NUMERIC} INTO NAME column_name VALUE value),
cats AS (
  UNPIVOT (SELECT month, {_BINARY_AS_TEXT}, {_TEXT} FROM monthly) ON {_BINARY}, {_TEXT}
  INTO NAME column_name VALUE value
),
counted AS (
  SELECT month, column_name, value, count(*) AS n,
         row_number() OVER (PARTITION BY month, column_name ORDER BY count(*) DESC, value) AS rk
  FROM cats GROUP BY month, column_name, value
)
SELECT month, column_name, median(value) AS median, NULL::VARCHAR AS mode, count(value)::BIGINT AS values
FROM nums GROUP BY month, column_name
UNION ALL
SELECT month, column_name, NULL::DOUBLE AS median, max(value) FILTER (WHERE rk = 1) AS mode, sum(n)::BIGINT AS values
FROM counted GROUP BY month, column_name"""

SITE_QUALITY_TREND_SQL = CELL_ISSUES_CTE + f"""
SELECT upper({_strip("r.site_code")}) AS site, CAST(date_trunc('week', r.received_at) AS DATE) AS week,
       count(DISTINCT r.record_id)::BIGINT AS records,
       (count(*) FILTER (WHERE c.issue = 'scan_missing'))::BIGINT AS missing,
       (count(*) FILTER (WHERE c.issue IN ('sentinel', 'unparsable', 'not_yes_no', 'out_of_range')))::BIGINT AS invalid,
       (count(*) FILTER (WHERE c.issue <> 'valid')) / (count(DISTINCT r.record_id) * 17) AS bad_share
FROM cell_issues c JOIN records r USING (record_id)
GROUP BY site, week"""

_TEXT_COLS = ("Gender", "CAEC", "CALC", "MTRANS", "NObeyesdad")
_BINARY_COLS = ("family_history_with_overweight", "FAVC", "SMOKE", "SCC")

# Every pair of values of a column is compared. DuckDB counts edits of bytes, so each character beyond ASCII becomes one
# byte, taken as unlike any in the other value.
CATEGORY_SPELLING_FIXES_SQL = TYPED_RECORDS_CTE + f""",
counts AS (
  SELECT column_name, value, count(*) AS cells
  FROM (UNPIVOT (SELECT {', '.join(_TEXT_COLS)} FROM typed) ON {', '.join(_TEXT_COLS)} INTO NAME column_name VALUE value)
  GROUP BY ALL
),
pairs AS (
  SELECT v.column_name, v.value, v.cells, w.value AS fix, w.cells AS fix_cells,
         levenshtein(regexp_replace(v.value, '[^\\x00-\\x7F]', '\x01', 'g'), regexp_replace(w.value, '[^\\x00-\\x7F]', '\x02', 'g')) AS distance
  FROM counts v JOIN counts w ON v.column_name = w.column_name AND w.cells >= 10 * v.cells AND w.value <> v.value
)
SELECT column_name, value, cells, fix, fix_cells, distance::INT AS distance FROM pairs
WHERE 4 * distance <= length(value)
QUALIFY row_number() OVER (PARTITION BY column_name, value ORDER BY distance, fix_cells DESC, fix) = 1"""

_EARLY_CLEAN_SQL = CLEAN_SURVEY_SQL.replace("FROM survey_raw", "FROM (FROM survey_raw WHERE received_at < TIMESTAMP '2026-01-01 00:00:00')")

REPUBLISH_CLEAN_SURVEY_SQL = f"""
WITH early AS ({_EARLY_CLEAN_SQL}), late AS ({CLEAN_SURVEY_SQL}),
compared AS (
  SELECT coalesce(a.record_id, b.record_id) AS record_id,
    CASE WHEN a.record_id IS NULL THEN 'added' WHEN b.record_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    concat_ws(',', {', '.join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _KEPT_LIST)}) AS differing
  FROM early a FULL JOIN late b ON a.record_id = b.record_id
)
SELECT record_id, change, CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM compared WHERE differing <> '' OR change <> 'changed'"""


def _fill_errors(c: str) -> str:
    statistic = f"median({c})" if c in _MEDIAN_COLS else "min(value)"
    truth = f"o.{c}" if c in _MEDIAN_COLS else f"lower(o.{c})"
    truth = f"CASE {truth} WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END" if c in _BINARY_COLS else truth
    error = "abs({0} - truth)" if c in _MEDIAN_COLS else "({0} <> truth)::INT::DOUBLE"
    if c in _MEDIAN_COLS:
        groups = f"SELECT Gender AS g, family_history_with_overweight AS f, {statistic} AS fill FROM typed GROUP BY ALL"
    else:
        groups = f"""SELECT Gender AS g, family_history_with_overweight AS f, {c} AS fill FROM typed WHERE {c} IS NOT NULL
          GROUP BY Gender, family_history_with_overweight, {c}
          QUALIFY row_number() OVER (PARTITION BY Gender, family_history_with_overweight ORDER BY count(*) DESC, {c}) = 1"""
    return f"""
SELECT '{c}' AS column_name, count(*) AS filled, avg({error.format('plain')}) AS plain_error, avg({error.format('coalesce(fill, plain)')}) AS grouped_error
FROM (SELECT {truth} AS truth, fills.{c} AS plain, fill
      FROM typed t JOIN survey_original o USING (record_id) CROSS JOIN fills
      LEFT JOIN ({groups}) ON g = t.Gender AND f = t.family_history_with_overweight
      WHERE t.{c} IS NULL)"""


GROUPED_FILL_ACCURACY_SQL = CLEAN_ROWS_CTE + "\nUNION ALL".join(_fill_errors(c) for c in _KEPT_LIST)


def _strength(c: str) -> str:
    if c in _MEDIAN_COLS:
        return f"""
SELECT '{c}' AS column_name, 'eta_squared' AS measure,
  CASE WHEN min(x) < max(x) AND count(DISTINCT k) > 1 THEN sum((mk - m) ** 2) / sum((x - m) ** 2) END AS strength
FROM (SELECT {c} AS x, NObeyesdad AS k, avg({c}) OVER () AS m, avg({c}) OVER (PARTITION BY NObeyesdad) AS mk FROM clean)"""
    return f"""
SELECT '{c}' AS column_name, 'cramers_v' AS measure, CASE WHEN least(r, k) > 1 THEN sqrt(chi2 / (n * (least(r, k) - 1))) END AS strength
FROM (
  SELECT count(DISTINCT v) AS r, count(DISTINCT l) AS k, any_value(n) AS n, sum((coalesce(o, 0) - vn * ln / n) ** 2 / (vn * ln / n)) AS chi2
  FROM (SELECT {c} AS v, count(*) AS vn FROM clean GROUP BY v) CROSS JOIN (SELECT NObeyesdad AS l, count(*) AS ln FROM clean GROUP BY l)
  CROSS JOIN (SELECT count(*) AS n FROM clean) LEFT JOIN (SELECT {c} AS v, NObeyesdad AS l, count(*) AS o FROM clean GROUP BY ALL) USING (v, l))"""


LEVEL_ASSOCIATION_STRENGTH_SQL = CLEAN_ROWS_CTE + "\nUNION ALL".join(_strength(c) for c in _KEPT_LIST if c != "NObeyesdad")

SUSPECT_LEVEL_LABELS_SQL = TYPED_RECORDS_CTE + """,
bodies AS (
  SELECT record_id, NObeyesdad, Weight / (Height * Height) AS bmi FROM typed
  WHERE Height IS NOT NULL AND Weight IS NOT NULL AND NObeyesdad IS NOT NULL
),
centres AS (
  SELECT NObeyesdad AS level, median(bmi) AS centre FROM bodies GROUP BY level HAVING count(*) >= 0.01 * (SELECT count(*) FROM bodies)
)
SELECT b.record_id, b.NObeyesdad, b.bmi, arg_min(o.level, (abs(b.bmi - o.centre), o.level)) AS suggested_level
FROM bodies b JOIN centres c ON c.level = b.NObeyesdad CROSS JOIN centres o
GROUP BY b.record_id, b.NObeyesdad, b.bmi, c.centre
HAVING bool_or(o.centre > least(b.bmi, c.centre) AND o.centre < greatest(b.bmi, c.centre))"""

LATE_ANSWER_QUALITY_SQL = CELL_ISSUES_CTE + f""",
per_record AS (
  SELECT record_id, count(*) FILTER (WHERE issue IN ('sentinel', 'unparsable', 'not_yes_no', 'out_of_range')) AS invalid
  FROM cell_issues GROUP BY record_id
),
lags AS (
  SELECT upper({_strip("r.site_code")}) AS site, invalid, r.received_at - r.answered_at > INTERVAL 48 HOUR AS late
  FROM records r JOIN per_record USING (record_id)
)
SELECT site, (count(*) FILTER (WHERE late))::BIGINT AS late_records, coalesce(sum(invalid) FILTER (WHERE late), 0)::BIGINT AS late_invalid,
  sum(invalid) FILTER (WHERE late) / (17 * count(*) FILTER (WHERE late)) AS late_share,
  (count(*) FILTER (WHERE NOT late))::BIGINT AS on_time_records, coalesce(sum(invalid) FILTER (WHERE NOT late), 0)::BIGINT AS on_time_invalid,
  sum(invalid) FILTER (WHERE NOT late) / (17 * count(*) FILTER (WHERE NOT late)) AS on_time_share
FROM lags GROUP BY site"""

# Every answer with its day of receipt, joined with each day on or after it.
DAILY_FILL_VALUES_SQL = TYPED_RECORDS_CTE + f""",
days AS (SELECT DISTINCT CAST(received_at AS DATE) AS batch_day FROM typed),
given AS (
  SELECT CAST(received_at AS DATE) AS day, column_name, number, CAST(NULL AS VARCHAR) AS text
  FROM (UNPIVOT (SELECT received_at, {_NUMERIC} FROM typed) ON {_NUMERIC} INTO NAME column_name VALUE number)
  UNION ALL
  SELECT CAST(received_at AS DATE), column_name, CAST(code AS DOUBLE), NULL
  FROM (UNPIVOT (SELECT received_at, {_BINARY} FROM typed) ON {_BINARY} INTO NAME column_name VALUE code)
  UNION ALL
  SELECT CAST(received_at AS DATE), column_name, NULL, text
  FROM (UNPIVOT (SELECT received_at, {_TEXT} FROM typed) ON {_TEXT} INTO NAME column_name VALUE text)
),
so_far AS (
  SELECT batch_day, column_name, count(*) AS values_so_far, count(*) FILTER (day = batch_day) AS day_values, median(number) AS middle
  FROM days JOIN given ON day <= batch_day GROUP BY batch_day, column_name
),
modes AS (
  SELECT batch_day, column_name, number, text
  FROM days JOIN given ON day <= batch_day JOIN column_spec USING (column_name)
  WHERE role <> 'numeric'
  GROUP BY batch_day, column_name, number, text
  QUALIFY row_number() OVER (PARTITION BY batch_day, column_name ORDER BY count(*) DESC, number, text) = 1
)
SELECT batch_day, column_name, coalesce(day_values, 0) AS day_values, coalesce(values_so_far, 0) AS values_so_far,
       CASE WHEN role = 'numeric' THEN middle ELSE number END AS number, text
FROM days CROSS JOIN column_spec
LEFT JOIN so_far USING (batch_day, column_name) LEFT JOIN modes USING (batch_day, column_name)
WHERE role <> 'drop'
"""
