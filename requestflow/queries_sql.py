"""Expected-result SQL of the ready-made queries, for DuckDB over the same tables.

Each ``<NAME>_SQL`` constant states what the query of the same name in
``requestflow.queries`` returns, written independently in plain SQL over the
views ``request_feed``, ``request_corrections``, ``api_pages`` and ``landing_files``.  Tests run both
and compare.  Where a query leaves a choice open (which of several rows tied
on the greatest version is kept, which groups tied at a top-k cut-off are
listed), the SQL and the query use the same explicit tie-breakers.

Rounding is done on exact integers (half away from zero), so the two engines
agree to the last digit.
"""

from __future__ import annotations

from requestflow.schema import CLEAN_COLUMNS, RAW_COLUMNS

# ISO local date-time, and a plain decimal number.
_TS_RE = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
_DAY_RE = r"\d{4}-\d{2}-\d{2}"
_NUM_RE = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"

_RAW = ", ".join(RAW_COLUMNS)
_CLEAN = ", ".join(CLEAN_COLUMNS)
_DAY = "DATE '2024-04-15'"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_TS_RE}') THEN TRY_CAST({c} AS TIMESTAMP) END"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUM_RE}') THEN TRY_CAST({c} AS DOUBLE) END"


def _typed_select(source: str) -> str:
    """Type and fill raw rows of ``source`` into the clean columns."""
    return f"""
    SELECT sr_number, sr_type, sr_short_code, owner_department, status, origin,
      {_ts('created_date')} AS created_date,
      {_ts('last_modified_date')} AS last_modified_date,
      {_ts('closed_date')} AS closed_date,
      street_address, city, state,
      coalesce(zip_code, 'Unknown') AS zip_code,
      coalesce(ward, 'Unknown') AS ward,
      coalesce(community_area, 'Unknown') AS community_area,
      coalesce(police_district, 'Unknown') AS police_district,
      {_num('latitude')} AS latitude,
      {_num('longitude')} AS longitude,
      ({_num('latitude')}) IS NULL OR ({_num('longitude')}) IS NULL AS is_missing_location,
      duplicate, legacy_record
    FROM {source}"""


_IS_DAILY = "(starts_with({c}, 'requests_daily_') AND suffix({c}, '.json'))"
_IS_BACKFILL = "(starts_with({c}, 'requests_backfill_') AND suffix({c}, '.json'))"

# The clean table the pipeline reaches: per key, the newest row of the last
# landed file holding it; typed; keyed rows with a valid creation time only.
_CLEAN_CTE = f"""
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sr_number
      ORDER BY landed_at DESC NULLS LAST, landed_file DESC NULLS LAST,
               last_modified_date DESC NULLS LAST) AS rn
    FROM request_feed) WHERE rn = 1
),
clean AS (
  SELECT * FROM ({_typed_select('current_rows')})
  WHERE sr_number IS NOT NULL AND created_date IS NOT NULL
)"""

_DAILY_BATCH_CTE = f"""
batch AS (
  SELECT * FROM request_feed
  WHERE {_IS_DAILY.format(c='landed_file')}
    AND landed_file IN (SELECT file_name FROM landing_files WHERE {_IS_DAILY.format(c='file_name')})
)"""

_PROFILE_COLUMNS = """
  count(*)::BIGINT AS total_records,
  count(*) FILTER (WHERE sr_number IS NULL)::BIGINT AS null_sr_number,
  count(*) FILTER (WHERE created_date IS NULL)::BIGINT AS null_created_date,
  (count(*) - count(DISTINCT sr_number))::BIGINT AS duplicate_count"""

_CHECKS_FROM_PROFILE = """
  SELECT {keep} 'non_empty' AS check_name, 'error' AS severity, 0::BIGINT AS failing_rows, total_records > 0 AS passed FROM profile
  UNION ALL SELECT {keep} 'null_sr_number', 'warn', null_sr_number, null_sr_number = 0 FROM profile
  UNION ALL SELECT {keep} 'null_created_date', 'warn', null_created_date, null_created_date = 0 FROM profile
  UNION ALL SELECT {keep} 'duplicate_sr_number', 'warn', duplicate_count, duplicate_count = 0 FROM profile"""


_REPORT_TAIL = """
totals AS (
  SELECT d.report_date,
    coalesce((SELECT count(*) FROM new_rows n WHERE n.report_date = d.report_date), 0)::BIGINT AS new_n,
    coalesce((SELECT count(*) FROM upd_rows u WHERE u.report_date = d.report_date), 0)::BIGINT AS upd_n
  FROM days d
),
tc AS (SELECT report_date, sr_type AS item, sr_type AS label, count(*)::BIGINT AS value FROM new_rows GROUP BY ALL),
wc AS (SELECT report_date, ward AS item, 'Ward ' || ward AS label, count(*)::BIGINT AS value FROM new_rows WHERE ward <> 'Unknown' GROUP BY ALL),
tr AS (SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY value DESC, item ASC NULLS LAST) AS rank FROM tc),
wr AS (SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY value DESC, item ASC NULLS LAST) AS rank FROM wc),
ranked AS (
  SELECT report_date, 'top_types' AS section, rank, label, value FROM tr WHERE rank <= 5
  UNION ALL
  SELECT report_date, 'top_wards', rank, label, value FROM wr WHERE rank <= 5
),
scaled AS (
  SELECT *, max(value) OVER (PARTITION BY report_date, section) AS top FROM ranked
),
rows_ AS (
  SELECT report_date, 'totals' AS section, 1 AS rank, 'New Requests' AS label, new_n AS value,
         NULL::INTEGER AS bar_pct, NULL::VARCHAR AS color FROM totals
  UNION ALL
  SELECT report_date, 'totals', 2, 'Updated Requests', upd_n, NULL::INTEGER, NULL::VARCHAR FROM totals
  UNION ALL
  SELECT report_date, section, rank, label, value,
         trunc(value::DOUBLE / top * 100)::INTEGER,
         list_extract(['#1f4e63', '#2c6e91', '#4a8ba8', '#6ba3bd', '#8fbdd1'], least(rank, 5)::INTEGER)
  FROM scaled
)
SELECT report_date, strftime(report_date, '%B %d, %Y') AS date_label, section, rank::INTEGER AS rank,
       label, value::BIGINT AS value, format('{:,}', value) AS value_text, bar_pct, color
FROM rows_"""


def _report_sql(days_sql: str) -> str:
    """Daily report rows for the days listed by ``days_sql`` (column report_date)."""
    return f"""
WITH {_CLEAN_CTE},
days AS ({days_sql}),
b AS (SELECT CAST(created_date AS DATE) AS cday, CAST(last_modified_date AS DATE) AS mday, sr_type, ward FROM clean),
new_rows AS (SELECT cday AS report_date, sr_type, ward FROM b WHERE cday IN (SELECT report_date FROM days)),
upd_rows AS (SELECT mday AS report_date FROM b WHERE mday IS NOT NULL AND mday <> cday AND mday IN (SELECT report_date FROM days)),
{_REPORT_TAIL}"""


# One run per daily file in landing order, each reporting on its own day over
# the state it leaves: per key, the newest row of the last file up to and
# including it (a key's row of file f holds from f until the next file with
# the key); rows without a valid creation time are not in that clean table.
REPLAY_DAILY_RUNS_SQL = f"""
WITH files AS (
  SELECT file_name AS landed_file, row_number() OVER (ORDER BY landed_at, file_name) AS pos, extract_date,
         {_IS_DAILY.format(c='file_name')} AS is_daily
  FROM landing_files),
per_file AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sr_number, landed_file ORDER BY last_modified_date DESC NULLS LAST) AS rn
    FROM request_feed WHERE sr_number IS NOT NULL) WHERE rn = 1),
placed AS (
  SELECT p.*, f.pos, lead(f.pos) OVER (PARTITION BY p.sr_number ORDER BY f.pos) AS until
  FROM per_file p JOIN files f ON p.landed_file = f.landed_file),
typed AS (
  SELECT pos, until, sr_type, coalesce(ward, 'Unknown') AS ward,
         {_ts('created_date')} AS created_ts, {_ts('last_modified_date')} AS modified_ts
  FROM placed),
states AS (
  SELECT pos, until, sr_type, ward, CAST(created_ts AS DATE) AS cday, CAST(modified_ts AS DATE) AS mday
  FROM typed WHERE created_ts IS NOT NULL),
runs AS (SELECT pos AS run, extract_date AS report_date FROM files WHERE is_daily),
days AS (SELECT report_date FROM runs),
new_rows AS (
  SELECT r.report_date, s.sr_type, s.ward FROM states s JOIN runs r ON s.cday = r.report_date
  WHERE r.run >= s.pos AND (s.until IS NULL OR r.run < s.until)),
upd_rows AS (
  SELECT r.report_date FROM states s JOIN runs r ON s.mday = r.report_date
  WHERE s.mday <> s.cday AND r.run >= s.pos AND (s.until IS NULL OR r.run < s.until)),
{_REPORT_TAIL}"""


LATEST_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sr_number
    ORDER BY last_modified_date DESC NULLS LAST, landed_at DESC NULLS LAST, landed_file DESC NULLS LAST) AS rn
  FROM request_feed) WHERE rn = 1"""

CLEAN_PROJECTION_SQL = _typed_select("request_feed")

REQUIRE_FIELDS_SQL = f"""
WITH latest AS ({LATEST_PER_KEY_SQL})
SELECT * FROM ({_typed_select('latest')}) WHERE sr_number IS NOT NULL AND created_date IS NOT NULL"""

CLEAN_REQUESTS_SQL = f"WITH {_CLEAN_CTE} SELECT {_CLEAN} FROM clean"

REQUESTS_BY_WARD_SQL = f"WITH {_CLEAN_CTE} SELECT ward, count(*)::BIGINT AS request_count FROM clean GROUP BY ward"

REQUESTS_BY_TYPE_SQL = f"WITH {_CLEAN_CTE} SELECT sr_type, count(*)::BIGINT AS request_count FROM clean GROUP BY sr_type"

RESPONSE_TIME_BY_TYPE_SQL = f"""
WITH {_CLEAN_CTE},
closed AS (
  SELECT sr_type, sum(date_diff('day', CAST(created_date AS DATE), CAST(closed_date AS DATE)))::BIGINT AS s,
         count(*)::BIGINT AS c
  FROM clean WHERE closed_date IS NOT NULL GROUP BY sr_type)
SELECT sr_type, (sign(s) * ((200 * abs(s) + c) // (2 * c)) / 100.0)::DOUBLE AS avg_days_to_close,
       c AS total_requests
FROM closed"""

RESOLUTION_RATE_SQL = f"""
WITH {_CLEAN_CTE},
g AS (SELECT status, count(*)::BIGINT AS n FROM clean GROUP BY status),
t AS (SELECT sum(n)::BIGINT AS total FROM g)
SELECT status, n AS request_count, (((20000 * n + total) // (2 * total)) / 100.0)::DOUBLE AS pct_of_total
FROM g, t"""

DAILY_VOLUME_SQL = f"""
WITH {_CLEAN_CTE}
SELECT CAST(created_date AS DATE) AS request_date, count(*)::BIGINT AS requests_created,
       count(*) FILTER (WHERE closed_date IS NULL)::BIGINT AS still_open
FROM clean GROUP BY 1"""

DAYS_TO_CLOSE_SQL = f"""
WITH {_CLEAN_CTE}
SELECT sr_number, date_diff('day', CAST(created_date AS DATE), CAST(closed_date AS DATE))::INTEGER AS days_to_close
FROM clean WHERE closed_date IS NOT NULL"""

GEO_POINTS_SQL = f"""
WITH {_CLEAN_CTE}
SELECT sr_type, ward, latitude, longitude, status FROM clean WHERE NOT is_missing_location"""

_IN_DAY = "({c} >= CAST({d} AS TIMESTAMP) AND {c} < CAST({d} + INTERVAL 1 DAY AS TIMESTAMP))"

CREATED_ON_DAY_SQL = f"WITH {_CLEAN_CTE} SELECT * FROM clean WHERE {_IN_DAY.format(c='created_date', d=_DAY)}"

UPDATED_ON_DAY_SQL = f"""
WITH {_CLEAN_CTE}
SELECT * FROM clean
WHERE {_IN_DAY.format(c='last_modified_date', d=_DAY)} AND NOT {_IN_DAY.format(c='created_date', d=_DAY)}"""

CREATED_COUNT_SQL = f"""
WITH {_CLEAN_CTE}
SELECT count(*)::BIGINT AS created_count FROM clean WHERE {_IN_DAY.format(c='created_date', d=_DAY)}"""

MODIFIED_COUNT_SQL = f"""
WITH {_CLEAN_CTE}
SELECT count(*)::BIGINT AS modified_count FROM clean
WHERE {_IN_DAY.format(c='last_modified_date', d=_DAY)} AND NOT {_IN_DAY.format(c='created_date', d=_DAY)}"""

TOP_TYPES_SQL = f"""
WITH {_CLEAN_CTE}
SELECT sr_type, count(*)::BIGINT AS type_count FROM clean
WHERE {_IN_DAY.format(c='created_date', d=_DAY)}
GROUP BY sr_type ORDER BY type_count DESC, sr_type ASC NULLS LAST LIMIT 5"""

TOP_WARDS_SQL = f"""
WITH {_CLEAN_CTE}
SELECT ward, count(*)::BIGINT AS ward_count FROM clean
WHERE {_IN_DAY.format(c='created_date', d=_DAY)} AND ward <> 'Unknown'
GROUP BY ward ORDER BY ward_count DESC, ward ASC NULLS LAST LIMIT 5"""

DAILY_REPORT_SQL = _report_sql(f"SELECT {_DAY} AS report_date")

REPORT_HISTORY_SQL = _report_sql(
    "SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2024-03-31', DATE '2024-04-30', INTERVAL 1 DAY) t(d)"
)

LOOKBACK_FILTER_SQL = f"""
SELECT * FROM request_feed WHERE {_ts('created_date')} >= TIMESTAMP '2024-01-01 08:00:00'"""

CHANGED_ON_DAY_SQL = f"""
SELECT * FROM request_feed
WHERE coalesce({_IN_DAY.format(c=_ts('created_date'), d=_DAY)}, false)
   OR coalesce({_IN_DAY.format(c=_ts('last_modified_date'), d=_DAY)}, false)"""

JSON_GLOB_SCAN_SQL = f"WITH {_DAILY_BATCH_CTE} SELECT {_RAW}, landed_file FROM batch"

BATCH_PROFILE_SQL = f"WITH {_DAILY_BATCH_CTE} SELECT {_PROFILE_COLUMNS} FROM batch"

FILE_PROFILES_SQL = f"SELECT landed_file, {_PROFILE_COLUMNS} FROM request_feed GROUP BY landed_file"

BATCH_CHECKS_SQL = (
    f"WITH {_DAILY_BATCH_CTE}, profile AS (SELECT {_PROFILE_COLUMNS} FROM batch)"
    + _CHECKS_FROM_PROFILE.format(keep="")
)

FILE_CHECKS_SQL = (
    f"WITH profile AS (SELECT landed_file, {_PROFILE_COLUMNS} FROM request_feed GROUP BY landed_file)"
    + _CHECKS_FROM_PROFILE.format(keep="landed_file,")
)

UNIQUENESS_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS total_rows, count(DISTINCT sr_number)::BIGINT AS distinct_ids
FROM request_feed WHERE {_IS_BACKFILL.format(c='landed_file')}"""

ARCHIVE_FILES_SQL = f"""
SELECT file_name, 'processed/' || file_name AS archive_name FROM landing_files
WHERE {_IS_DAILY.format(c='file_name')} AND landed_at <= TIMESTAMP '2024-04-16 08:30:00'"""

CAST_TIMESTAMPS_SQL = f"""
SELECT raw_text, coalesce({_ts('raw_text')}, CASE WHEN regexp_full_match(raw_text, '{_DAY_RE}') THEN TRY_CAST(raw_text AS TIMESTAMP) END) AS parsed FROM (
  SELECT created_date AS raw_text FROM request_feed
  UNION SELECT last_modified_date FROM request_feed
  UNION SELECT closed_date FROM request_feed) WHERE raw_text IS NOT NULL"""

CAST_COORDINATES_SQL = f"""
SELECT raw_text, {_num('raw_text')} AS parsed FROM (
  SELECT latitude AS raw_text FROM request_feed
  UNION SELECT longitude FROM request_feed) WHERE raw_text IS NOT NULL"""

FILL_UNKNOWN_SQL = """
SELECT column_name, raw_value, coalesce(raw_value, 'Unknown') AS filled FROM (
  SELECT DISTINCT 'zip_code' AS column_name, zip_code AS raw_value FROM request_feed
  UNION SELECT DISTINCT 'ward', ward FROM request_feed
  UNION SELECT DISTINCT 'community_area', community_area FROM request_feed
  UNION SELECT DISTINCT 'police_district', police_district FROM request_feed)"""

BACKFILL_SQL = f"SELECT {_RAW} FROM request_feed WHERE {_IS_BACKFILL.format(c='landed_file')}"


def _merge_sql(source_cte: str) -> str:
    """Backfilled target merged with ``source`` (a CTE body over request_feed)."""
    return f"""
WITH t AS ({BACKFILL_SQL}),
s AS ({source_cte}),
s_keys AS (SELECT DISTINCT sr_number FROM s WHERE sr_number IS NOT NULL),
t_keys AS (SELECT DISTINCT sr_number FROM t WHERE sr_number IS NOT NULL)
SELECT s.* FROM t JOIN s ON t.sr_number = s.sr_number
UNION ALL
SELECT * FROM t WHERE sr_number IS NULL OR sr_number NOT IN (SELECT sr_number FROM s_keys)
UNION ALL
SELECT * FROM s WHERE sr_number IS NULL OR sr_number NOT IN (SELECT sr_number FROM t_keys)"""


def _latest_source(where: str) -> str:
    return f"""
SELECT {_RAW} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sr_number
    ORDER BY last_modified_date DESC NULLS LAST, landed_at DESC NULLS LAST, landed_file DESC NULLS LAST) AS rn
  FROM request_feed WHERE {where}) WHERE rn = 1"""


UPSERT_SQL = _merge_sql(
    f"SELECT DISTINCT {_RAW} FROM request_feed WHERE landed_file = 'requests_daily_2024-04-15.json'"
)

UPSERT_LATEST_SQL = _merge_sql(_latest_source("landed_file = 'requests_daily_2024-04-15.json'"))

DAILY_LOAD_SQL = _merge_sql(
    _latest_source(
        _IS_DAILY.format(c="landed_file")
        + f" AND landed_file IN (SELECT file_name FROM landing_files WHERE {_IS_DAILY.format(c='file_name')})"
    )
)

# Backfill rows as seeded, then each daily file applied in landing order:
# a non-null key ends as the newest row of the last file holding it, in as
# many copies as the backfill held (at least one); null-key rows are the
# backfill's plus one per daily file that has any.
INCREMENTAL_FILE_INGEST_SQL = f"""
WITH bf AS ({BACKFILL_SQL}),
daily AS (
  SELECT * FROM request_feed WHERE {_IS_DAILY.format(c='landed_file')}
),
daily_last AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sr_number
      ORDER BY landed_at DESC, landed_file DESC, last_modified_date DESC NULLS LAST) AS rn
    FROM daily WHERE sr_number IS NOT NULL) WHERE rn = 1
),
copies AS (SELECT sr_number, count(*) AS c FROM bf WHERE sr_number IS NOT NULL GROUP BY 1),
null_daily AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY landed_file ORDER BY last_modified_date DESC NULLS LAST) AS rn
    FROM daily WHERE sr_number IS NULL) WHERE rn = 1
)
SELECT {_RAW} FROM bf WHERE sr_number IS NULL OR sr_number NOT IN (SELECT sr_number FROM daily_last)
UNION ALL
SELECT {", ".join("d." + c for c in RAW_COLUMNS)}
FROM daily_last d LEFT JOIN copies k ON d.sr_number = k.sr_number,
     range(coalesce(k.c, 1)) r(i)
UNION ALL
SELECT {_RAW} FROM null_daily"""

OPEN_BACKLOG_SQL = f"""
WITH {_CLEAN_CTE},
o AS (
  SELECT sr_type, date_diff('day', CAST(created_date AS DATE), DATE '2024-04-30') AS age
  FROM clean WHERE created_date <= TIMESTAMP '2024-04-30 08:00:00' AND (closed_date IS NULL OR closed_date > TIMESTAMP '2024-04-30 08:00:00')),
g AS (SELECT sr_type, count(*)::BIGINT AS n, sum(age)::BIGINT AS s, max(age)::INTEGER AS mx FROM o GROUP BY sr_type)
SELECT sr_type, n AS open_requests, (sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0)::DOUBLE AS avg_age_days,
       mx AS max_age_days
FROM g"""

STALE_OVERWRITES_SQL = """
WITH per_file AS (
  SELECT sr_number, landed_file, landed_at, max(last_modified_date) AS v
  FROM request_feed WHERE sr_number IS NOT NULL GROUP BY ALL),
cur AS (
  SELECT sr_number, v AS current_version, landed_file AS current_file FROM (
    SELECT *, row_number() OVER (PARTITION BY sr_number ORDER BY landed_at DESC NULLS LAST, landed_file DESC NULLS LAST) AS rn
    FROM per_file) WHERE rn = 1),
new AS (
  SELECT sr_number, v AS newest_version, landed_file AS newest_file FROM (
    SELECT *, row_number() OVER (PARTITION BY sr_number
      ORDER BY v DESC NULLS LAST, landed_at DESC NULLS LAST, landed_file DESC NULLS LAST) AS rn
    FROM per_file) WHERE rn = 1)
SELECT sr_number, current_version, current_file, newest_version, newest_file
FROM cur JOIN new USING (sr_number)
WHERE newest_version IS NOT NULL AND (current_version IS NULL OR current_version < newest_version)"""

_RECORD_SHAPE = (
    '[{"sr_number":"VARCHAR","sr_type":"VARCHAR","status":"VARCHAR","created_date":"VARCHAR",'
    '"last_modified_date":"VARCHAR","closed_date":"VARCHAR","ward":"VARCHAR","latitude":"VARCHAR",'
    '"longitude":"VARCHAR","duplicate":"BOOLEAN","location":{"latitude":"VARCHAR","longitude":"VARCHAR"},'
    '"legacy_record":"BOOLEAN"}]'
)

_WHOLE_ARRAY = "(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END)"

_RECORD_FIELDS = """
       recs[i].sr_number AS sr_number, recs[i].sr_type AS sr_type, recs[i].status AS status,
       recs[i].created_date AS created_date, recs[i].last_modified_date AS last_modified_date,
       recs[i].closed_date AS closed_date, recs[i].ward AS ward, recs[i].latitude AS latitude,
       recs[i].longitude AS longitude, recs[i].duplicate AS duplicate"""

JSON_SCAN_SQL = f"""
WITH arr AS (
  SELECT page_id, CASE WHEN {_WHOLE_ARRAY} THEN json_transform(body, '{_RECORD_SHAPE}') END AS recs
  FROM api_pages WHERE http_status = 200 AND {_WHOLE_ARRAY})
SELECT page_id, (i - 1)::INTEGER AS position, {_RECORD_FIELDS},
       recs[i].location AS location, recs[i].legacy_record AS legacy_record
FROM arr, range(1, len(recs) + 1) t(i)"""

# Pages on the chain 0, L, 2L ...; an extract stops at its first short or
# unreadable page, and succeeds when every step up to it is present and the
# stopping page is readable.
_PAGING_CTE = f"""
facts AS (
  SELECT *,
    CASE WHEN page_limit > 0 AND page_offset >= 0 AND page_offset % page_limit = 0
         THEN page_offset // page_limit END AS step,
    (http_status = 200 AND {_WHOLE_ARRAY}) AS readable
  FROM api_pages),
facts2 AS (SELECT *, CASE WHEN readable THEN json_array_length(body) END AS records FROM facts),
stops AS (
  SELECT extract_id,
    min(step) FILTER (WHERE step IS NOT NULL AND (NOT readable OR records < page_limit)) AS stop_step,
    min(fetched_at) FILTER (WHERE step = 0) AS first_fetched_at,
    arg_min(where_clause, page_offset) AS where_clause
  FROM facts2 GROUP BY extract_id),
ok AS (
  SELECT s.extract_id, s.stop_step, s.first_fetched_at, s.where_clause
  FROM stops s JOIN facts2 f ON f.extract_id = s.extract_id AND f.step <= s.stop_step
  GROUP BY ALL
  HAVING count(DISTINCT f.step) = s.stop_step + 1 AND bool_or(f.step = s.stop_step AND f.readable)),
read AS (
  SELECT f.* FROM facts2 f JOIN ok ON f.extract_id = ok.extract_id WHERE f.step <= ok.stop_step)"""

PAGED_API_SCAN_SQL = f"""
WITH {_PAGING_CTE},
arr AS (
  SELECT extract_id, page_offset,
         CASE WHEN readable THEN json_transform(body, '{_RECORD_SHAPE}') END AS recs
  FROM read)
SELECT extract_id, page_offset, (i - 1)::INTEGER AS position, {_RECORD_FIELDS}
FROM arr, range(1, len(recs) + 1) t(i)"""


API_EXTRACT_SQL = f"""
WITH {_PAGING_CTE},
counts AS (SELECT extract_id, sum(records)::BIGINT AS record_count FROM read GROUP BY extract_id),
named AS (
  SELECT ok.extract_id, record_count, first_fetched_at,
    CASE
      WHEN regexp_matches(where_clause,
             'created_date >= ''{_DAY_RE}T00:00:00\\.000'' AND created_date <= ''{_DAY_RE}T23:59:59\\.999''')
        THEN 'requests_daily_' || regexp_extract(where_clause, 'created_date >= ''({_DAY_RE})T00:00:00', 1) || '.json'
      WHEN regexp_full_match(where_clause, '\\s*created_date\\s*>=\\s*''[^'']*''\\s*')
        THEN 'requests_backfill_' || strftime(CAST(first_fetched_at AS DATE), '%Y-%m-%d') || '.json'
    END AS file_name
  FROM ok JOIN counts ON ok.extract_id = counts.extract_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY first_fetched_at DESC, extract_id DESC) AS rn
  FROM named WHERE file_name IS NOT NULL AND record_count > 0)
SELECT file_name, extract_id, record_count, first_fetched_at FROM ranked WHERE rn = 1"""

_AUDITED = ("sr_type", "ward", "status", "created_date", "last_modified_date", "closed_date", "latitude", "longitude")

# Each load of a key next to the one before it; the backfill stands before every daily file.
CLEAN_CHANGES_SQL = f"""
WITH landed AS (
  SELECT * FROM request_feed UNION ALL BY NAME SELECT * FROM request_corrections),
placed AS (
  SELECT *, {_IS_DAILY.format(c='landed_file')} AS daily FROM landed
  WHERE sr_number IS NOT NULL AND ({_IS_DAILY.format(c='landed_file')} OR {_IS_BACKFILL.format(c='landed_file')})),
states AS (
  SELECT *, row_number() OVER (PARTITION BY sr_number ORDER BY daily, landed_at, landed_file) AS load FROM (
    SELECT *, row_number() OVER (PARTITION BY sr_number, landed_file ORDER BY last_modified_date DESC NULLS LAST) AS rn
    FROM placed) WHERE rn = 1),
typed AS ({_typed_select('states').replace('duplicate, legacy_record', 'duplicate, legacy_record, load, daily, landed_file')}),
sides AS (
  SELECT a.landed_file, a.sr_number, b.sr_number IS NOT NULL AS had, a.created_date IS NOT NULL AS has,
    {', '.join(f'b.{c} AS before_{c}' for c in _AUDITED)},
    {', '.join(f'CASE WHEN a.created_date IS NOT NULL THEN a.{c} END AS after_{c}' for c in _AUDITED)},
    {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in CLEAN_COLUMNS)} AS differs
  FROM typed a LEFT JOIN typed b ON a.sr_number = b.sr_number AND a.load = b.load + 1 AND b.created_date IS NOT NULL
  WHERE a.daily)
SELECT landed_file, sr_number, CASE WHEN NOT had THEN 'added' WHEN NOT has THEN 'removed' ELSE 'changed' END AS change,
  {', '.join(f'before_{c}' for c in _AUDITED)}, {', '.join(f'after_{c}' for c in _AUDITED)}
FROM sides WHERE (had OR has) AND differs"""

# Every chain is followed step by step; a loop is left when it meets a request a second time.
DUPLICATE_INCIDENTS_SQL = f"""
WITH RECURSIVE landed AS (
  SELECT * FROM request_feed UNION ALL BY NAME SELECT * FROM request_corrections),
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sr_number
      ORDER BY landed_at DESC, landed_file DESC, last_modified_date DESC NULLS LAST) AS rn
    FROM landed) WHERE rn = 1),
clean AS (
  SELECT sr_number, parent_sr_number AS parent, {_ts('created_date')} AS created, {_ts('closed_date')} AS closed
  FROM current_rows WHERE sr_number IS NOT NULL AND {_ts('created_date')} IS NOT NULL),
walk AS (
  SELECT sr_number, sr_number AS last, [sr_number] AS seen, false AS looped FROM clean
  UNION ALL
  SELECT w.sr_number, c.parent, list_append(w.seen, c.parent), list_contains(w.seen, c.parent)
  FROM walk w JOIN clean c ON w.last = c.sr_number WHERE c.parent IS NOT NULL AND NOT w.looped),
ends AS (
  SELECT sr_number, CASE WHEN looped THEN list_min(list_slice(seen, list_position(seen, last), len(seen))) ELSE last END AS incident
  FROM (SELECT *, row_number() OVER (PARTITION BY sr_number ORDER BY len(seen) DESC) AS rn FROM walk) WHERE rn = 1)
SELECT incident AS incident_number, count(*)::BIGINT AS request_count, count(*) FILTER (WHERE closed IS NULL)::BIGINT AS open_count,
  min(created) AS first_created, max(created) AS last_created
FROM ends JOIN clean USING (sr_number) GROUP BY incident"""

TIME_TO_CLOSE_CURVE_SQL = f"""
WITH {_CLEAN_CTE},
waited AS (
  SELECT sr_type, coalesce(closed_date::DATE <= DATE '2024-04-29', false) AS done,
    CASE WHEN closed_date::DATE <= DATE '2024-04-29' THEN greatest(closed_date::DATE - created_date::DATE, 0)
      ELSE DATE '2024-04-29' - created_date::DATE END AS days
  FROM clean WHERE created_date::DATE <= DATE '2024-04-29'),
closed AS (SELECT sr_type, days, count(*) AS closed FROM waited WHERE done GROUP BY ALL),
risk AS (
  SELECT c.*, (SELECT count(*) FROM waited w WHERE w.sr_type IS NOT DISTINCT FROM c.sr_type AND w.days >= c.days) AS at_risk FROM closed c)
SELECT sr_type, days::INTEGER AS days, at_risk::BIGINT AS at_risk, closed::BIGINT AS closed,
  product(1 - closed / at_risk) OVER (PARTITION BY sr_type ORDER BY days) AS share_open FROM risk"""

CATEGORY_SPELLINGS_SQL = f"""
WITH {_CLEAN_CTE},
counted AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS spelling, count(*)::BIGINT AS request_count FROM clean WHERE {c} IS NOT NULL GROUP BY {c}" for c in ('sr_type', 'status', 'owner_department', 'origin', 'city'))}),
keyed AS (SELECT *, lower(regexp_replace(spelling, '^\\s+|\\s+$', '', 'g')) AS category FROM counted)
SELECT k.column_name, k.spelling, (
    SELECT s.spelling FROM keyed s WHERE s.column_name = k.column_name AND s.category = k.category
    ORDER BY s.request_count DESC, s.spelling LIMIT 1) AS standard, k.request_count
FROM keyed k"""

EXTRACT_GAPS_SQL = f"""
WITH requests AS (
  SELECT sr_number, min({_ts('created_date')}) AS created_date, min(landed_at) AS first_landed_at
  FROM request_feed WHERE sr_number IS NOT NULL GROUP BY sr_number),
files AS (
  SELECT 'requests_backfill_2024-03-31.json' AS name, TIMESTAMP '2024-01-01 08:00:00' AS a, TIMESTAMP '2024-03-31 08:00:00' AS b
  UNION ALL
  SELECT 'requests_daily_' || strftime(d, '%Y-%m-%d') || '.json', d, d + INTERVAL 1 DAY
  FROM range(TIMESTAMP '2024-03-31', TIMESTAMP '2024-04-30', INTERVAL 1 DAY) t(d))
SELECT sr_number, name AS missing_from, created_date, first_landed_at
FROM requests JOIN files ON created_date >= a AND created_date < b
WHERE NOT EXISTS (SELECT 1 FROM request_feed f WHERE f.sr_number = requests.sr_number AND f.landed_file = name)"""

_STATE = [c for c in CLEAN_COLUMNS if c not in ("sr_number", "last_modified_date")]
REQUEST_HISTORY_SQL = f"""
WITH landed AS (
  SELECT * FROM request_feed UNION ALL BY NAME SELECT * FROM request_corrections),
states AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sr_number, {_ts('last_modified_date')} ORDER BY landed_at DESC) AS rn
    FROM landed WHERE sr_number IS NOT NULL) WHERE rn = 1),
typed AS ({_typed_select('states')}),
flagged AS (
  SELECT *, row({', '.join(_STATE)}) IS DISTINCT FROM lag(row({', '.join(_STATE)})) OVER w OR row_number() OVER w = 1 AS starts
  FROM typed WINDOW w AS (PARTITION BY sr_number ORDER BY last_modified_date NULLS FIRST))
SELECT sr_number, row_number() OVER w AS version, last_modified_date AS valid_from, lead(last_modified_date) OVER w AS valid_to,
  lead(1) OVER w IS NULL AS is_current, {', '.join(_STATE)}
FROM flagged WHERE starts WINDOW w AS (PARTITION BY sr_number ORDER BY last_modified_date NULLS FIRST)"""

# The clean table is put together anew for every load, then grouped.
REPORTING_HISTORY_SQL = f"""
WITH landed AS (
  SELECT * FROM request_feed UNION ALL BY NAME SELECT * FROM request_corrections),
loads AS (
  SELECT landed_file, row_number() OVER (ORDER BY starts_with(landed_file, 'requests_daily_'), min(landed_at), landed_file) AS load
  FROM landed GROUP BY landed_file),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, o.load AS row_load, row_number() OVER (PARTITION BY sr_number, l.landed_file ORDER BY last_modified_date DESC NULLS LAST) AS rn
    FROM landed l JOIN loads o USING (landed_file) WHERE sr_number IS NOT NULL) WHERE rn = 1),
tables AS (
  SELECT * FROM (
    SELECT r.*, o.load, row_number() OVER (PARTITION BY o.load, sr_number ORDER BY row_load DESC) AS rn
    FROM latest r JOIN loads o ON r.row_load <= o.load) WHERE rn = 1),
clean AS (
  SELECT * FROM ({_typed_select('tables').replace('duplicate, legacy_record', 'duplicate, legacy_record, load')}) WHERE created_date IS NOT NULL),
closed AS (SELECT load, sr_type, count(*) AS n, sum(closed_date::DATE - created_date::DATE) AS s FROM clean WHERE closed_date IS NOT NULL GROUP BY ALL),
statuses AS (SELECT load, status, count(*) AS n, sum(count(*)) OVER (PARTITION BY load) AS total FROM clean GROUP BY load, status),
found AS (
  SELECT load, 'requests_by_ward' AS report_table, ward AS group_value, count(*)::BIGINT AS request_count, NULL::DOUBLE AS measure FROM clean GROUP BY ALL
  UNION ALL SELECT load, 'requests_by_type', sr_type, count(*), NULL FROM clean GROUP BY ALL
  UNION ALL SELECT load, 'response_time_by_type', sr_type, n, sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 FROM closed
  UNION ALL SELECT load, 'resolution_rate', status, n, ((20000 * n + total) // (2 * total)) / 100.0 FROM statuses
  UNION ALL SELECT load, 'daily_volume', strftime(created_date, '%Y-%m-%d'), count(*), count(*) FILTER (WHERE closed_date IS NULL) FROM clean GROUP BY ALL)
SELECT landed_file, report_table, group_value, request_count, measure FROM found JOIN loads USING (load)"""

# Every request lacking an area next to every one that has it; the nearest stays.
RECOVERED_AREAS_SQL = f"""
WITH {_CLEAN_CTE},
areas AS (
  UNPIVOT (SELECT sr_number, radians(latitude) AS up, radians(longitude) AS east, ward, community_area, police_district, zip_code
           FROM clean WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
  ON ward, community_area, police_district, zip_code INTO NAME area VALUE value
),
pairs AS (
  SELECT m.sr_number, m.area, s.value, s.sr_number AS source_sr_number,
    2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((m.up - s.up) / 2), 2) + cos(m.up) * cos(s.up) * pow(sin((m.east - s.east) / 2), 2)))) AS distance_m
  FROM areas m JOIN areas s ON m.area = s.area AND m.value IN ('Unknown', '') AND s.value NOT IN ('Unknown', '')
)
SELECT sr_number, area, unnest(arg_min(struct_pack(value, source_sr_number, distance_m), struct_pack(distance_m, source_sr_number)))
FROM pairs GROUP BY sr_number, area"""

ORACLE_SQL = {
    "category_spellings": CATEGORY_SPELLINGS_SQL,
    "request_history": REQUEST_HISTORY_SQL,
    "reporting_history": REPORTING_HISTORY_SQL,
    "clean_changes": CLEAN_CHANGES_SQL,
    "recovered_areas": RECOVERED_AREAS_SQL,
    "duplicate_incidents": DUPLICATE_INCIDENTS_SQL,
    "latest_per_key": LATEST_PER_KEY_SQL,
    "clean_projection": CLEAN_PROJECTION_SQL,
    "require_fields": REQUIRE_FIELDS_SQL,
    "geo_points": GEO_POINTS_SQL,
    "created_on_day": CREATED_ON_DAY_SQL,
    "updated_on_day": UPDATED_ON_DAY_SQL,
    "lookback_filter": LOOKBACK_FILTER_SQL,
    "changed_on_day": CHANGED_ON_DAY_SQL,
    "cast_timestamps": CAST_TIMESTAMPS_SQL,
    "cast_coordinates": CAST_COORDINATES_SQL,
    "fill_unknown": FILL_UNKNOWN_SQL,
}
