"""Streaming jobs backfilled from the stored tables. Each job is stopped and resumed after every batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions import times
from clickloom.queries import definitions as sql
from clickloom.queries.dataset import read_table, unpack_export
from clickloom.sources.exports import stream_csv_events
from clickloom.sources.filesystem import SharedPath
from clickloom.sources.scratch import create_work_folder
from clickloom.streaming import active_users, alerts, conversions, ingest, sessions
from clickloom.streaming.replay import deliver, replay, replay_unordered


def stream_csv_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV export one folder at a time, appending valid events to date partitions exactly once.

    Events become available as soon as their file lands, ahead of the next batch load. Late events are
    never dropped. Returns the contents of the output folder.
    """
    _, month_folders = unpack_export(spark, data_dir)
    input_folder = create_work_folder(spark, "inbox")
    output_folder = create_work_folder(spark, "events")
    start_job = partial(
        ingest.start_event_folder, stream_csv_events(spark, input_folder), output_folder
    )
    deliver(
        [SharedPath(spark, folder) for folder in month_folders],
        SharedPath(spark, input_folder),
        start_job,
    )
    return ingest.read_event_folder(spark, output_folder)


STREAM_CSV_TO_FOLDER_SQL = (
    f"{sql.WITH_CSV_ROWS} SELECT {sql.EVENT_COLUMNS_SQL}, event_date FROM usable"
)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the main export out of order and return the sessions table.

    A late event may extend a session, move its start or merge two sessions. Superseded rows are
    retracted, so the table always matches the batch result.
    """
    output_folder = create_work_folder(spark, "sessions")
    events = read_table(spark, data_dir, "shop_events").select("event_time", "user_id")
    replay_unordered(events, partial(sessions.start_sessions, folder=output_folder))
    return sessions.read_sessions(spark, output_folder)


STREAM_SESSIONS_SQL = f"""{sql.WITH_SESSIONS}
SELECT session_id, user_id, session_start_kst, session_end_kst, events FROM visits"""


def stream_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the main export out of order and return weekly active user counts.

    Counts are exact after every batch: users are deduplicated per week, and late events are included.
    """
    output_folder = create_work_folder(spark, "weekly-users")
    events = read_table(spark, data_dir, "shop_events").select("event_time", "user_id")
    replay_unordered(
        events, partial(active_users.start_weekly_users, folder=output_folder)
    )
    return active_users.read_weekly_users(spark, output_folder)


STREAM_WEEKLY_ACTIVE_USERS_SQL = f"""{sql.WITH_EVENTS}
SELECT week_start_kst, count(DISTINCT user_id) AS wau_users, count(*) AS events FROM usable GROUP BY ALL"""


def stream_sliding_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each day's deliveries and count active users in 1-hour windows that slide every 15 minutes.

    Only events from the 48 hours up to their delivery are counted, which keeps very late events and
    clock errors out of the live view. Every event is either counted or quarantined.
    """
    output_folder = create_work_folder(spark, "sliding-users")
    replay(
        read_table(spark, data_dir, "late_events"),
        times.period_number(times.epoch_second_floor("delivered_at"), times.DAY),
        partial(active_users.start_sliding_users, folder=f"{output_folder}/windows"),
        partial(active_users.start_untimely_events, folder=f"{output_folder}/untimely"),
    )
    return active_users.read_sliding_users(spark, f"{output_folder}/windows")


STREAM_SLIDING_ACTIVE_USERS_SQL = f"""
SELECT {sql.seoul_time_sql("window_start")} AS window_start_kst, count(DISTINCT user_id) AS users, count(*) AS events
FROM (SELECT user_id,
             time_bucket(INTERVAL 15 MINUTE, event_time_utc) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM {sql.valid_events_sql("late_events")} WHERE event_time_utc BETWEEN delivered_at - INTERVAL 48 HOUR AND delivered_at)
GROUP BY window_start"""


def stream_new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate delivered rows against the main export and earlier deliveries.

    This protects downstream steps from resent rows, no matter how late a duplicate arrives. New rows
    pass through unchanged, whether valid or not.
    """
    output_folder = create_work_folder(spark, "new-rows")
    start_job = partial(
        ingest.start_new_rows,
        known=read_table(spark, data_dir, "shop_events"),
        folder=output_folder,
    )
    replay(read_table(spark, data_dir, "late_events"), F.col("delivery_no"), start_job)
    return ingest.read_new_rows(spark, output_folder)


STREAM_NEW_ROWS_ONLY_SQL = f"SELECT {sql.SOURCE_COLUMNS_SQL} FROM late_events EXCEPT SELECT {sql.SOURCE_COLUMNS_SQL} FROM shop_events"


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the main export and join each purchase to the cart events from the preceding 30 minutes.

    One row per cart-purchase pair for the same user and product, with the elapsed time between them.
    The two events may arrive in either order and arbitrarily late.
    """
    output_folder = create_work_folder(spark, "conversions")
    events = read_table(spark, data_dir, "shop_events").select(
        "event_time", "event_type", "product_id", "user_id"
    )
    replay_unordered(
        events, partial(conversions.start_conversions, folder=output_folder)
    )
    return conversions.read_conversions(spark, output_folder)


STREAM_CART_TO_PURCHASE_SQL = f"""{sql.WITH_EVENTS}
SELECT DISTINCT user_id, product_id, c.event_time_utc AS carted_at_utc, p.event_time_utc AS purchased_at_utc,
       p.t - c.t AS wait_seconds
FROM usable c JOIN usable p USING (user_id, product_id)
WHERE c.event_type = 'cart' AND p.event_type = 'purchase' AND p.t - c.t BETWEEN 0 AND 1800"""


def stream_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run ledger out of order and return alerts for failed, crashed and stalled runs.

    A run is stalled if it logged no terminal state within an hour and the ledger has entries past that
    deadline. This detects a crash long before the next run would.
    """
    output_folder = create_work_folder(spark, "alerts")
    replay_unordered(
        read_table(spark, data_dir, "run_ledger"),
        partial(alerts.start_run_alerts, folder=output_folder),
    )
    return alerts.read_run_alerts(spark, output_folder)


STREAM_RUN_ALERTS_SQL = f"""{sql.WITH_RUNS}
SELECT warehouse, run_id, state AS alert, logged_at AS alert_at FROM known WHERE state IN ('failed', 'recovered')
UNION ALL
SELECT warehouse, run_id, 'stalled', started_at + INTERVAL 1 HOUR AS due FROM runs
WHERE (least(success_at, failed_at, recovered_at) <= due) IS NOT TRUE AND due < (SELECT max(logged_at) FROM known)"""
