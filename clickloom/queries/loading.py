"""Queries that ingest exports into the session table and report on it."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from clickloom.functions import times
from clickloom.operators.engagement import daily_activity
from clickloom.operators.quality import reconcile_row_counts
from clickloom.operators.visits import events_per_session_day
from clickloom.parameters import DEFAULT_GAP_MINUTES, DayRange
from clickloom.plans.load import (
    Load,
    Reader,
    quarantine_invalid_lines,
    run_load,
    store_sessions,
)
from clickloom.plans.maintenance import restore_catalog
from clickloom.plans.report import load_then_report, run_report
from clickloom.plans.requests import run_requests
from clickloom.queries import definitions as sql
from clickloom.queries.dataset import (
    MONTHS,
    REPORT_DAYS,
    build_initial_load,
    build_initial_export_load,
    allocate_table,
    read_export,
    read_table,
    table_path,
    unpack_export,
)
from clickloom.sources.day_folder import read_days, register_temp_view
from clickloom.sources.exports import read_csv_events, read_parquet_events
from clickloom.sources.ledger import RunLedger
from clickloom.sources.lines import unpacked_folder
from clickloom.sources.scratch import create_work_folder

_WEEKLY_COUNTS = f"""
SELECT week_start_kst, count(DISTINCT user_id) AS wau_users, count(DISTINCT session_id) AS wau_sessions
FROM {sql.sessionize_sql("usable")} WHERE {sql.IN_REPORT_DAYS} GROUP BY ALL"""


def read_event_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export with the source schema, setting malformed fields to null.

    Returns one row per data line, including duplicates. A malformed field never fails the read or
    affects the row's other fields, so one corrupt export cannot block a load.
    """
    _, input_dirs = unpack_export(spark, data_dir)
    return read_csv_events(spark, input_dirs)


READ_EVENT_CSV_SQL = (
    f"{sql.WITH_CSV_ROWS} SELECT {sql.SOURCE_COLUMNS_SQL} FROM csv_rows"
)


def ingest_csv_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export into a new catalog table, record the run in the ledger, and return the table.

    This is the main job. The table has one row per event in the reporting period; the full export is
    sessionized before the date filter is applied.
    """
    _, input_dirs = unpack_export(spark, data_dir)
    load = build_initial_load(spark, input_dirs)
    run_load(spark, load)
    return load.table.read(spark)


INGEST_CSV_TO_TABLE_SQL = f"""{sql.WITH_CSV_ROWS}
SELECT {sql.TABLE_COLUMNS_SQL} FROM {sql.sessionize_sql("usable")} WHERE {sql.IN_REPORT_DAYS}"""


def ingest_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export, then report weekly users and sessions from the catalog table.

    The report runs only after the load succeeds, so it never reads a partially written table.
    """
    _, input_dirs = unpack_export(spark, data_dir)
    return load_then_report(spark, build_initial_load(spark, input_dirs))


INGEST_THEN_REPORT_SQL = sql.WITH_CSV_ROWS + _WEEKLY_COUNTS


def weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dates of the main export to a catalog table, then print and return the weekly report.

    Returns distinct user and session counts per week. Only partitions in the reporting period are
    read, so the first and last weeks may be partial.
    """
    table_dir, table = allocate_table(spark)
    store_sessions(read_export(spark, data_dir), table_dir)
    restore_catalog(spark, table, table_dir)
    return run_report(spark, table, REPORT_DAYS)


WEEKLY_REPORT_SQL = sql.WITH_EVENTS + _WEEKLY_COUNTS


def daily_activity_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dates of the main export and aggregate daily activity directly from the files.

    Supports consumers with file access but no metastore. The ledger in the `_jobs` subdirectory is
    excluded from the read. `sessions` counts sessions active on each date, and `started_sessions`
    counts those that started on it.
    """
    table_dir, table = allocate_table(spark)
    input_paths = [table_path(data_dir, "shop_events")]
    with RunLedger(spark, table_dir).run(
        table_dir, days=None, gap_minutes=DEFAULT_GAP_MINUTES, inputs=input_paths
    ):
        store_sessions(read_parquet_events(spark, input_paths), table_dir)
    return daily_activity(register_temp_view(spark, table_dir, view_name=table.table))


DAILY_ACTIVITY_FROM_FOLDER_SQL = f"""{sql.WITH_SESSIONS}
SELECT event_date, count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (t = start_t) AS started_sessions
FROM clicks GROUP BY ALL"""


def reload_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main export, then idempotently reload two weeks to include late-arriving events.

    Only partitions in the reloaded date range are overwritten. Returns the stored row count per date
    and session.
    """
    export_path, late_path = (
        table_path(data_dir, name) for name in ("shop_events", "late_events")
    )
    table_dir = create_work_folder(spark, "table")
    store_sessions(read_parquet_events(spark, export_path), table_dir, REPORT_DAYS)
    for _ in range(2):
        store_sessions(
            read_parquet_events(spark, [export_path, late_path]),
            table_dir,
            DayRange("2019-11-11", "2019-11-24"),
        )
    return events_per_session_day(read_days(spark, table_dir))


RELOAD_DAY_RANGE_SQL = f"""{sql.WITH_SESSIONS},
fuller AS {sql.valid_events_sql(f"(FROM shop_events UNION ALL SELECT {sql.SOURCE_COLUMNS_SQL} FROM late_events)")},
reloaded AS (FROM {sql.sessionize_sql("fuller")} WHERE event_date BETWEEN DATE '2019-11-11' AND DATE '2019-11-24'),
kept AS (FROM clicks WHERE {sql.IN_REPORT_DAYS} AND event_date NOT IN (SELECT event_date FROM reloaded))
SELECT event_date, session_id, count(*) AS events FROM (FROM kept UNION ALL FROM reloaded) GROUP BY ALL"""


def _load_by_month(
    spark: SparkSession, load: Load, october_until: int, november_from: int
) -> DataFrame:
    """Load October from events before `october_until`, then November from events at or after `november_from`.

    Both bounds are in epoch seconds.
    """
    epoch_seconds = times.parse_event_time("event_time")

    def make_filtered_reader(condition: Column) -> Reader:
        return lambda spark_session, paths: read_parquet_events(
            spark_session, paths
        ).filter(condition)

    run_load(
        spark,
        replace(load, days=MONTHS["2019-10"]),
        make_filtered_reader(epoch_seconds < october_until),
    )
    run_load(
        spark,
        replace(load, days=MONTHS["2019-11"]),
        make_filtered_reader(epoch_seconds >= november_from),
    )
    return events_per_session_day(load.table.read(spark))


def load_next_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load October, then November with a one-day lookback to preserve session IDs across the boundary.

    A session that started before the lookback window still gets a new ID. Returns the catalog table's
    row count per date and session.
    """
    load = build_initial_export_load(spark, data_dir)
    november_start = int(datetime(2019, 11, 1, tzinfo=UTC).timestamp())
    return _load_by_month(
        spark,
        load,
        october_until=november_start,
        november_from=november_start - times.DAY,
    )


LOAD_NEXT_PERIOD_SQL = f"""{sql.WITH_EVENTS},
october AS {sql.sessionize_sql("usable WHERE event_time_utc < TIMESTAMP '2019-11-01'")},
november AS {sql.sessionize_sql("usable WHERE event_time_utc >= TIMESTAMP '2019-10-31'")}
SELECT event_date, session_id, count(*) AS events
FROM (FROM october WHERE event_date BETWEEN DATE '2019-10-01' AND DATE '2019-10-31'
      UNION ALL FROM november WHERE event_date BETWEEN DATE '2019-11-01' AND DATE '2019-11-30')
GROUP BY ALL"""


def load_continuing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load October, then load November incrementally, resuming open sessions from the stored table.

    The inputs do not overlap and sessions of any length keep their IDs, so the table matches a single
    load of both months. Returns its row count per date and session.
    """
    load = replace(build_initial_export_load(spark, data_dir), continue_sessions=True)
    november_start = times.seoul_midnight(MONTHS["2019-11"].first)
    return _load_by_month(
        spark, load, october_until=november_start, november_from=november_start
    )


LOAD_CONTINUING_SESSIONS_SQL = f"""{sql.WITH_SESSIONS}
SELECT event_date, session_id, count(*) AS events FROM clicks WHERE {sql.IN_REPORT_DAYS} GROUP BY ALL"""


def run_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the submitted load requests against a single new table and report their outcomes.

    Returns one row per request with its outcome (rejected for invalid parameters, failed or succeeded),
    the number of rows written, and the day, row and session counts visible in the catalog afterwards.
    """
    export_root, _ = unpack_export(spark, data_dir)
    table_dir, table = allocate_table(spark)
    requests = read_table(spark, data_dir, "load_requests")
    return run_requests(
        requests, table_dir, table_dir, table, partial(unpacked_folder, export_root)
    )


RUN_LOAD_REQUESTS_SQL = rf"""{sql.WITH_CSV_ROWS},
requests AS (
    SELECT request_id, inputs, coalesce(session_gap_minutes, 5) AS gap, coalesce(repair_partitions, true) AS repair,
           try_cast(regexp_extract(start_date, '^\d\d\d\d-\d\d-\d\d$') AS DATE) AS first_day,
           try_cast(regexp_extract(end_date, '^\d\d\d\d-\d\d-\d\d$') AS DATE) AS last_day,
           CASE WHEN (len(inputs) > 0 AND first_day <= last_day AND gap >= 1) IS NOT TRUE THEN 'rejected'
                WHEN list_has_all((SELECT list(DISTINCT parse_dirpath(file_path)) FROM event_csv_lines), inputs)
                THEN 'success' ELSE 'failed' END AS outcome
    FROM load_requests),
given AS (FROM requests JOIN usable ON outcome = 'success' AND list_contains(inputs, parse_dirpath(file_path))),
written AS (
    FROM {sql.sessionize_sql("given", "gap * 60", "request_id, user_id")} WHERE event_date BETWEEN first_day AND last_day),
registered AS (
    SELECT request_id, max(request_id) FILTER (outcome = 'success' AND repair) OVER (ORDER BY request_id) AS last_repair
    FROM requests),
visible_days AS (
    SELECT r.request_id, event_date, max(w.request_id) AS writer
    FROM registered r JOIN (SELECT DISTINCT request_id, event_date FROM written) w ON w.request_id <= r.request_id
    GROUP BY ALL HAVING min(w.request_id) <= min(last_repair))
SELECT r.request_id, r.outcome, (SELECT count(*) FROM written WHERE request_id = r.request_id) AS written_rows,
       count(DISTINCT w.event_date) AS visible_days, count(session_id) AS visible_rows,
       count(DISTINCT session_id) AS visible_sessions
FROM requests r LEFT JOIN visible_days v USING (request_id)
LEFT JOIN written w ON w.request_id = v.writer AND w.event_date = v.event_date
GROUP BY r.request_id, r.outcome"""


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines with their file path, line number and failure reason.

    Loads silently drop or partially parse these lines, so use this output to report them upstream. The
    reason is the first match among 'bad_time', 'no_user', 'field_count' and 'bad_number'; lines with
    either of the first two are flagged as `dropped`.
    """
    return quarantine_invalid_lines(
        read_table(spark, data_dir, "event_csv_lines"),
        f"{create_work_folder(spark, 'quarantine')}/lines",
    )


QUARANTINE_CSV_LINES_SQL = f"""{sql.WITH_CSV_ROWS}
SELECT file_path, line_no, line_text,
       CASE WHEN {sql.VALID_TIME} IS NULL THEN 'bad_time'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN len(fields) <> 9 THEN 'field_count'
            WHEN fields[3] IS NOT NULL AND product_id IS NULL OR fields[4] IS NOT NULL AND category_id IS NULL
                 OR fields[7] IS NOT NULL AND price IS NULL THEN 'bad_number' END AS reason,
       reason IN ('bad_time', 'no_user') AS dropped
FROM csv_rows WHERE reason IS NOT NULL"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the main export and reconcile daily input counts with rows stored and rows dropped, by reason.

    `stored_rows` is counted from the written table, so counts that do not sum to `input_rows` indicate
    data loss. Rows without a valid timestamp are grouped under a null date.
    """
    raw_events = read_export(spark, data_dir)
    table_dir = create_work_folder(spark, "table")
    store_sessions(raw_events, table_dir, REPORT_DAYS)
    return reconcile_row_counts(raw_events, read_days(spark, table_dir), REPORT_DAYS)


LOAD_RECONCILIATION_SQL = f"""
SELECT event_date, count(*) AS input_rows, count(*) FILTER (event_date IS NULL) AS bad_time,
       count(event_date) FILTER (user_id IS NULL) AS no_user,
       count(user_id) FILTER (NOT {sql.IN_REPORT_DAYS}) AS out_of_range,
       count(user_id) FILTER ({sql.IN_REPORT_DAYS}) AS stored_rows
FROM (SELECT user_id, {sql.seoul_time_sql(sql.VALID_TIME)}::DATE AS event_date FROM shop_events) GROUP BY ALL"""
