"""Shared SQL fragments and common table expressions for the DuckDB reference queries."""

SOURCE_COLUMNS_SQL = "event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session"
PASSTHROUGH_COLUMNS_SQL = (
    "event_type, product_id, category_id, category_code, brand, price, user_id"
)
EVENT_COLUMNS_SQL = f"event_time_utc, event_time_kst, {PASSTHROUGH_COLUMNS_SQL}, user_session AS source_user_session"
TABLE_COLUMNS_SQL = f"{EVENT_COLUMNS_SQL}, session_id, session_start_kst, event_date"
IN_REPORT_DAYS = "event_date BETWEEN DATE '2019-10-01' AND DATE '2019-11-30'"
REVENUE = "coalesce(sum(price) FILTER (event_type = 'purchase' AND isfinite(price)), 0)"

VALID_TIME = r"""
CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d( UTC)?')
     THEN try_strptime(left(event_time, 19), '%Y-%m-%d %H:%M:%S') END"""


def seoul_time_sql(utc_expr: str) -> str:
    return f"timezone('Asia/Seoul', timezone('UTC', {utc_expr}))"


def week_start_sql(day: str) -> str:
    return f"strftime(date_trunc('week', {day}), '%Y-%m-%d')"


def valid_events_sql(source: str, timestamp_expr: str = VALID_TIME) -> str:
    """Build a subquery of valid `source` rows with epoch seconds `t`, UTC and KST times, date, week and department."""
    return f"""(
    SELECT *, epoch(event_time_utc)::BIGINT AS t, {seoul_time_sql("event_time_utc")} AS event_time_kst,
           event_time_kst::DATE AS event_date, {week_start_sql("event_date")} AS week_start_kst,
           coalesce(nullif(split_part(category_code, '.', 1), ''), 'unknown') AS department
    FROM (SELECT *, {timestamp_expr} AS event_time_utc FROM {source})
    WHERE event_time_utc IS NOT NULL AND user_id IS NOT NULL)"""


def sessionize_sql(
    events: str, gap_seconds: int | str = 300, user: str = "user_id"
) -> str:
    """Build a subquery that sessionizes `events` over a per-user window. `pause` is the gap before each event."""
    return f"""(
    SELECT *, user_id || '_' || start_t AS session_id,
           {seoul_time_sql("make_timestamp(start_t * 1000000)")} AS session_start_kst
    FROM (SELECT *, max(t) FILTER (pause IS NULL OR pause >= {gap_seconds})
                    OVER (PARTITION BY {user} ORDER BY t) AS start_t
          FROM (SELECT *, t - lag(t) OVER (PARTITION BY {user} ORDER BY t) AS pause FROM {events})))"""


WITH_EVENTS = f"WITH RECURSIVE usable AS {valid_events_sql('shop_events')}"

WITH_SESSIONS = f"""{WITH_EVENTS},
clicks AS {sessionize_sql("usable")},
visits AS (
    SELECT session_id, user_id, session_start_kst, arg_max(event_time_kst, t) AS session_end_kst, start_t,
           max(t) AS end_t, end_t - start_t AS seconds, count(*) AS events, min(week_start_kst) AS week_start_kst
    FROM clicks GROUP BY session_id, user_id, session_start_kst, start_t)"""


def _parse_bigint_sql(index: int) -> str:
    return rf"CASE WHEN regexp_full_match(fields[{index}], '[+-]?\d+') THEN try_cast(fields[{index}] AS BIGINT) END"


WITH_CSV_ROWS = f"""WITH RECURSIVE data_lines AS (
    SELECT *, [nullif(regexp_replace(field[2:], '^"(.*)"$', '\\1'), '')
               FOR field IN regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)')] AS fields
    FROM event_csv_lines WHERE trim(line_text) <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_path)),
csv_rows AS (
    SELECT *, fields[1] AS event_time, fields[2] AS event_type, {_parse_bigint_sql(3)} AS product_id,
           {_parse_bigint_sql(4)} AS category_id, fields[5] AS category_code, fields[6] AS brand,
           try_cast(fields[7] AS DOUBLE) AS price, {_parse_bigint_sql(8)} AS user_id, fields[9] AS user_session
    FROM data_lines),
usable AS {valid_events_sql("csv_rows")}"""

WITH_RUNS = """WITH known AS (
    SELECT DISTINCT * FROM run_ledger WHERE state IN ('started', 'success', 'failed', 'recovered')),
runs AS (
    SELECT warehouse, run_id,
           min(logged_at) FILTER (known.state = 'started') AS started_at,
           min(logged_at) FILTER (known.state = 'success') AS success_at,
           min(logged_at) FILTER (known.state = 'failed') AS failed_at,
           min(logged_at) FILTER (known.state = 'recovered') AS recovered_at,
           any_value(start_date) FILTER (known.state = 'started') AS start_date,
           any_value(end_date) FILTER (known.state = 'started') AS end_date,
           any_value(session_gap_minutes) FILTER (known.state = 'started') AS session_gap_minutes,
           any_value(inputs) FILTER (known.state = 'started') AS inputs,
           any_value(error_text) FILTER (known.state = 'failed') AS error_text,
           CASE WHEN failed_at IS NOT NULL THEN 'failed'
                WHEN success_at <= coalesce(recovered_at, success_at) THEN 'success'
                WHEN recovered_at IS NOT NULL THEN 'recovered' ELSE 'started' END AS state
    FROM known GROUP BY warehouse, run_id)"""
