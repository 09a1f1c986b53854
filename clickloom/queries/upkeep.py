"""Table maintenance queries: catalog recovery, session gap changes, late data, retention, erasure and analyses."""

import calendar
import re
from contextlib import suppress
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions import times
from clickloom.operators import late
from clickloom.operators.copies import count_duplicates
from clickloom.operators.coverage import lineage
from clickloom.operators.engagement import daily_activity
from clickloom.operators.quality import audit_sessions
from clickloom.parameters import DEFAULT_GAP_MINUTES, DayRange
from clickloom.plans import retention
from clickloom.plans.analyses import analyze
from clickloom.plans.deliveries import merge_deliveries, merge_delivery
from clickloom.plans.load import run_load, store_sessions
from clickloom.plans.maintenance import compact, resessionize, restore_catalog
from clickloom.plans.upkeep import SessionGapConflictError
from clickloom.queries import definitions as sql
from clickloom.queries.dataset import (
    REPORT_DAYS,
    build_initial_export_load,
    read_events,
    read_export,
    read_table,
    unpack_export,
    unique_catalog_table,
)
from clickloom.sources.day_folder import read_days
from clickloom.sources.exports import read_csv_events
from clickloom.sources.ledger import RunLedger
from clickloom.sources.scratch import (
    create_app_temp_folder,
    materialize,
    create_work_folder,
)

_WITH_DELIVERED = (
    f"{sql.WITH_SESSIONS}, delivered AS {sql.valid_events_sql('late_events')}"
)
_IDENTITY = f"t, event_time_utc, event_time_kst, event_date, {sql.PASSTHROUGH_COLUMNS_SQL}, user_session"


def rebuild_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table, drop it from the catalog, restore it from its files, and query it for daily counts.

    The table is external, so restoring a lost catalog entry needs no reload, and the restore is
    idempotent. One row per registered date partition with its event, user and session counts.
    """
    load = build_initial_export_load(spark, data_dir)
    run_load(spark, load)
    load.table.drop(spark)
    restore_catalog(spark, load.table, load.table_path)
    restored_events = restore_catalog(spark, load.table, load.table_path)
    return daily_activity(restored_events).drop("started_sessions")


REBUILD_CATALOG_SQL = f"""{sql.WITH_SESSIONS}
SELECT event_date, count(*) AS events, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM clicks WHERE {sql.IN_REPORT_DAYS} GROUP BY ALL"""


def resessionize_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the main export with a 5-minute session gap, then resessionize it in place with a 30-minute gap.

    This allows changing the gap when the raw files are no longer available. Only `session_id` and
    `session_start_kst` change. Returns the rewritten table.
    """
    table_path = create_work_folder(spark, "table")
    store_sessions(read_export(spark, data_dir), table_path, REPORT_DAYS)
    resessionize(spark, table_path, gap_minutes=30)
    return read_days(spark, table_path)


RESESSIONIZE_STORED_TABLE_SQL = f"""{sql.WITH_EVENTS}
SELECT {sql.TABLE_COLUMNS_SQL} FROM {sql.sessionize_sql(f"usable WHERE {sql.IN_REPORT_DAYS}", 1800)}"""


def audit_stored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export one monthly folder at a time, and find sessions split at load boundaries.

    One row per stored day, counting the events and sessions whose ids differ from those a single full
    load would assign. Days with nonzero counts should be reloaded.
    """
    _, month_folders = unpack_export(spark, data_dir)
    table_path = create_work_folder(spark, "table")
    for folder in month_folders:
        store_sessions(
            read_csv_events(spark, folder), table_path, _parse_folder_month(folder)
        )
    return audit_sessions(read_days(spark, table_path))


def _parse_folder_month(folder: str) -> DayRange | None:
    """Return the date range for a folder's YYYY-MM suffix, or None (meaning all dates) if it has none."""
    if match := re.search(r"(\d{4})-(0[1-9]|1[0-2])$", folder):
        year, month = map(int, match.groups())
        return DayRange(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )
    return None


AUDIT_STORED_SESSIONS_SQL = f"""{sql.WITH_CSV_ROWS},
monthly AS (SELECT *, parse_dirpath(file_path) AS folder FROM usable),
stored AS (
    SELECT user_id, t, event_date, session_id AS stored_id FROM {sql.sessionize_sql("monthly", user="folder, user_id")}
    WHERE strftime(event_date, '%Y-%m') = folder)
SELECT event_date, count(*) AS events, count(*) FILTER (stored_id <> session_id) AS stale_events,
       count(DISTINCT stored_id) FILTER (stored_id <> session_id) AS stale_sessions
FROM {sql.sessionize_sql("stored")} GROUP BY ALL"""


def upsert_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the main export, merge the late deliveries into it one by one, and return the table.

    A delivered event is inserted once, unless it already exists. Sessions that it merges or moves get
    updated ids, so the result is the same as if all events had arrived on time, without a full reload.
    """
    table_path = create_work_folder(spark, "table")
    store_sessions(read_export(spark, data_dir), table_path)
    merge_deliveries(read_table(spark, data_dir, "late_events"), table_path)
    return read_days(spark, table_path)


UPSERT_LATE_DELIVERIES_SQL = f"""{_WITH_DELIVERED},
stored AS (
    SELECT {_IDENTITY} FROM usable
    UNION ALL (SELECT {_IDENTITY} FROM delivered EXCEPT SELECT {_IDENTITY} FROM usable))
SELECT {sql.TABLE_COLUMNS_SQL} FROM {sql.sessionize_sql("stored")}"""


def maintain_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, resessionize, merge into and compact a table, reading it through the catalog after each step.

    Step 1 loads with a 5-minute gap and step 2 changes it to 30. Step 3 attempts a merge with the old
    gap and is rejected, step 4 merges with the ledger's gap, and step 5 compacts. Each job updates the ledger
    and the catalog itself. One row per step and stored day, with the gap recorded in its lineage.
    """
    load = build_initial_export_load(spark, data_dir)
    late_events = read_table(spark, data_dir, "late_events")

    def try_merge_with_stale_gap() -> None:
        with suppress(SessionGapConflictError):
            merge_delivery(late_events, load.table_path, DEFAULT_GAP_MINUTES)

    def snapshot_daily_counts(step: int) -> DataFrame:
        partition_lineage = lineage(RunLedger(spark, load.ledger_path).rows())
        counts = daily_activity(load.table.read(spark)).join(
            partition_lineage, "event_date", "left"
        )
        gap = F.col("session_gap_minutes").alias("gap_minutes")
        return materialize(
            counts.select(
                F.lit(step).alias("step"), "event_date", "events", "sessions", gap
            ),
            "days",
        )

    steps = (
        lambda: run_load(spark, load),
        lambda: resessionize(spark, load.table_path, gap_minutes=30),
        try_merge_with_stale_gap,
        lambda: merge_delivery(late_events, load.table_path),
        lambda: compact(spark, load.table_path),
    )
    snapshots = []
    for step, run_step in enumerate(steps, start=1):
        run_step()
        snapshots.append(snapshot_daily_counts(step))
    return reduce(DataFrame.union, snapshots)


MAINTAIN_CATALOG_TABLE_SQL = f"""{_WITH_DELIVERED},
loaded AS (FROM clicks WHERE {sql.IN_REPORT_DAYS}),
stored AS (SELECT {_IDENTITY} FROM loaded),
merged AS (FROM stored UNION ALL (SELECT {_IDENTITY} FROM delivered EXCEPT FROM stored)),
versions AS (
    SELECT 1 AS step, 5 AS gap_minutes, event_date, session_id FROM loaded
    UNION ALL SELECT unnest([2, 3]), 30, event_date, session_id FROM {sql.sessionize_sql("stored", 1800)}
    UNION ALL SELECT unnest([4, 5]), 30, event_date, session_id FROM {sql.sessionize_sql("merged", 1800)})
SELECT step, event_date, count(*) AS events, count(DISTINCT session_id) AS sessions, gap_minutes
FROM versions GROUP BY ALL"""


def analyze_stored_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the main export and summarize growth, sessions and attribution for a three-week range within it.

    Data outside the range still provides context: previously seen users are not new, sessions that end after
    the range are not truncated, and purchases keep their full 7-day lookback window. One row per week.
    """
    table_path = create_work_folder(spark, "table")
    date_range = DayRange("2019-11-04", "2019-11-24")
    store_sessions(read_export(spark, data_dir), table_path)
    events = read_days(spark, table_path)

    def aggregate_by_week(
        analysis_name: str, date_col: Column, count_alias: str, **sum_cols: str
    ) -> DataFrame:
        grouped = analyze(events, analysis_name, date_range).groupBy(
            times.week_label(times.week_start(date_col))
        )
        return grouped.agg(
            F.count("*").alias(count_alias),
            *(F.sum(col).alias(name) for name, col in sum_cols.items()),
        )

    start_day = F.to_date("session_start_kst")
    purchase_day = times.seoul_date(times.epoch_second("purchased_at_utc"))
    sessions = aggregate_by_week(
        "session_summary", start_day, "started_sessions", session_events="events"
    )
    purchases = aggregate_by_week(
        "purchase_attribution", purchase_day, "purchases", purchase_views="view_count"
    )
    return (
        analyze(events, "weekly_growth_accounting", date_range)
        .filter(F.col("wau_users") > 0)
        .select("week_start_kst", "new_users", "retained_users", "lost_users")
        .join(sessions, "week_start_kst", "left")
        .join(purchases, "week_start_kst", "left")
        .fillna(0)
    )


ANALYZE_STORED_RANGE_SQL = f"""{sql.WITH_SESSIONS},
active AS (SELECT DISTINCT user_id, week_start_kst::DATE AS monday FROM usable),
seen AS (SELECT *, lag(monday) OVER (PARTITION BY user_id ORDER BY monday) AS before FROM active),
growth AS (
    SELECT monday, monday::VARCHAR AS label, count(*) FILTER (before IS NULL) AS new_users,
           count(*) FILTER (before = monday - 7) AS retained_users
    FROM seen WHERE monday BETWEEN DATE '2019-11-04' AND DATE '2019-11-24' GROUP BY monday),
bought AS (
    SELECT DISTINCT user_id, product_id, t, week_start_kst FROM usable
    WHERE event_type = 'purchase' AND product_id IS NOT NULL)
SELECT label AS week_start_kst, new_users, retained_users,
       (SELECT count(*) FROM active WHERE monday = g.monday - 7) - retained_users AS lost_users,
       (SELECT count(*) FROM visits WHERE week_start_kst = label) AS started_sessions,
       (SELECT coalesce(sum(events), 0)::BIGINT FROM visits WHERE week_start_kst = label) AS session_events,
       (SELECT count(*) FROM bought WHERE week_start_kst = label) AS purchases,
       (SELECT count(*) FROM bought b JOIN usable v USING (user_id, product_id)
        WHERE b.week_start_kst = label AND v.event_type = 'view' AND b.t - v.t BETWEEN 0 AND 604800) AS purchase_views
FROM growth g"""


def expire_old_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the main export, expire the partitions before November, and report exact counts for every week.

    Only a summary of the expired partitions is retained. One row per week with its stored and expired event
    counts, and the distinct users and sessions across both; any that span the cutoff are counted once.
    """
    table_path = create_app_temp_folder(spark, "table")
    table = unique_catalog_table()
    store_sessions(read_export(spark, data_dir), str(table_path))
    restore_catalog(spark, table, str(table_path))
    table_path.remove_parts(
        retention.expire_days(spark, str(table_path), "2019-11-01", table=table)
    )
    return retention.weekly_history(table.read(spark), str(table_path))


EXPIRE_OLD_DAYS_SQL = f"""{sql.WITH_SESSIONS}
SELECT week_start_kst, count(*) FILTER (event_date >= DATE '2019-11-01') AS stored_events,
       count(*) FILTER (event_date < DATE '2019-11-01') AS expired_events,
       count(DISTINCT user_id) AS wau_users, count(DISTINCT session_id) AS wau_sessions
FROM clicks GROUP BY ALL"""


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the main export, erase all events for the users in the last late delivery, and return the table.

    Those users serve as a sample erasure list. All other rows keep their session ids, and only the
    partitions that contain a listed user are rewritten.
    """
    table_path = create_app_temp_folder(spark, "table")
    table = unique_catalog_table()
    store_sessions(read_export(spark, data_dir), str(table_path))
    restore_catalog(spark, table, str(table_path))
    late_events = read_table(spark, data_dir, "late_events")
    users_to_erase = late_events.filter(
        F.col("delivery_no") == late_events.agg(F.max("delivery_no")).scalar()
    )
    table_path.remove_parts(
        retention.erase_users(users_to_erase, str(table_path), table=table)
    )
    return table.read(spark)


ERASE_USERS_SQL = f"""{sql.WITH_SESSIONS}
SELECT {sql.TABLE_COLUMNS_SQL} FROM clicks
ANTI JOIN (FROM late_events WHERE delivery_no = (SELECT max(delivery_no) FROM late_events)) USING (user_id)"""


def late_session_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published sessions that late deliveries merge, move or extend.

    Downstream consumers need this to update stored session ids. One row per changed session with its current
    id and the first change that applies: 'merged' with another, 'moved' to an earlier start, or 'extended' at its end.
    """
    return late.session_changes(
        read_events(spark, data_dir), read_events(spark, data_dir, "late_events")
    )


LATE_SESSION_CHANGES_SQL = f"""{_WITH_DELIVERED},
fuller AS (SELECT user_id, t FROM usable UNION ALL SELECT user_id, t FROM delivered),
now AS (SELECT session_id, user_id, start_t, max(t) AS end_t FROM {sql.sessionize_sql("fuller")} GROUP BY ALL)
SELECT was.session_id AS old_session_id, now.session_id AS new_session_id, was.user_id,
       CASE WHEN count(*) OVER (PARTITION BY now.session_id) > 1 THEN 'merged'
            WHEN now.start_t < was.start_t THEN 'moved' ELSE 'extended' END AS change_kind
FROM visits was JOIN now ON was.user_id = now.user_id AND was.start_t BETWEEN now.start_t AND now.end_t
WHERE was.start_t <> now.start_t OR was.end_t <> now.end_t"""


def restate_weekly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly user and session counts after each late delivery, with deltas from the previous counts.

    One row per delivery and week, showing how long a published metric takes to stabilize. User counts
    never decrease; session counts can, since a late event may merge two sessions.
    """
    return late.weekly_restatements(
        read_table(spark, data_dir, "shop_events"),
        read_table(spark, data_dir, "late_events"),
    )


RESTATE_WEEKLY_REPORT_SQL = f"""{_WITH_DELIVERED},
versions AS (SELECT delivery_no AS version FROM late_events UNION SELECT NULL),
known AS (
    SELECT version, user_id, t, week_start_kst FROM versions
    JOIN (FROM usable UNION ALL BY NAME FROM delivered) ON delivery_no IS NULL OR delivery_no <= version),
counts AS (
    SELECT version, week_start_kst, count(DISTINCT user_id) AS wau_users, count(DISTINCT session_id) AS wau_sessions
    FROM {sql.sessionize_sql("known", user="version, user_id")} GROUP BY ALL)
SELECT version AS delivery_no, week_start_kst, wau_users, wau_sessions,
       wau_users - lag(wau_users, 1, 0) OVER w AS users_change,
       wau_sessions - lag(wau_sessions, 1, 0) OVER w AS sessions_change
FROM counts WINDOW w AS (PARTITION BY week_start_kst ORDER BY version NULLS FIRST) QUALIFY version IS NOT NULL"""


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the affected dates, new event counts and lateness of each late delivery.

    One row per delivery and day, for choosing the range to reload. An event is new if it appears in neither
    the main export nor an earlier delivery. `max_late_seconds` is negative for events dated in the
    future.
    """
    return late.summarize_lateness(
        read_table(spark, data_dir, "shop_events"),
        read_table(spark, data_dir, "late_events"),
    )


DELIVERY_LATENESS_SQL = f"""{_WITH_DELIVERED},
firsts AS (
    SELECT {_IDENTITY}, min(delivery_no) AS first_delivery FROM (FROM usable UNION ALL BY NAME FROM delivered)
    GROUP BY ALL HAVING count(delivery_no) = count(*))
SELECT delivery_no, event_date, count(*) AS events,
       (SELECT count(*) FROM firsts WHERE first_delivery = d.delivery_no AND event_date = d.event_date) AS new_events,
       max(epoch(date_trunc('second', delivered_at))::BIGINT - t) AS max_late_seconds
FROM delivered d GROUP BY delivery_no, event_date"""


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct source rows across the main export and late deliveries, with occurrence counts.

    This measures how often the source resends rows. Invalid rows are included; strings must match
    exactly, and comparisons are null-safe.
    """
    return count_duplicates(
        read_table(spark, data_dir, "shop_events"),
        read_table(spark, data_dir, "late_events"),
    )


DISTINCT_EVENTS_SQL = f"""
SELECT {sql.SOURCE_COLUMNS_SQL}, count(*) AS copies, count(delivery_no) AS late_copies
FROM (FROM shop_events UNION ALL BY NAME FROM late_events) GROUP BY ALL"""
