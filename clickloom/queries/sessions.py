"""Queries for sessionization, session metrics and session gap validation."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import shop, times
from clickloom.operators import pauses, visits
from clickloom.operators.events import (
    published_columns,
    timestamped_events,
    usable_events,
)
from clickloom.operators.sessions import attach_sessions, sessionize
from clickloom.queries import definitions as sql
from clickloom.queries.dataset import read_events, read_export, read_table


def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events from the main export with UTC and KST timestamps and the KST date.

    Equivalent to the session table without its two session columns. Requires no shuffle.
    """
    return read_events(spark, data_dir).select(*published_columns(), "event_date")


NORMALIZE_EVENT_TIMES_SQL = (
    f"{sql.WITH_EVENTS} SELECT {sql.EVENT_COLUMNS_SQL}, event_date FROM usable"
)


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize valid events from the main export, adding normalized timestamps and the KST date.

    Five or more minutes of inactivity starts a new session. Session IDs combine the user ID and the
    start time in epoch seconds (e.g. 1_1569888000), so they are deterministic across reruns.
    """
    return sessionize(read_export(spark, data_dir))


SESSIONIZE_EVENTS_SQL = (
    f"{sql.WITH_SESSIONS} SELECT {sql.TABLE_COLUMNS_SQL} FROM clicks"
)


def sessionize_other_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the `events` table, which has a different schema, using a 12-hour gap.

    The same approach works for any table with a user ID and a timestamp. Timestamps are truncated to
    seconds, and rows missing either value are dropped.
    """
    events = timestamped_events(read_table(spark, data_dir, "events"), "ts")
    return attach_sessions(events, gap_minutes=720).select(
        "event_id",
        "user_id",
        times.seconds_to_ntz("event_second").alias("event_time_utc"),
        "event_date",
        shop.session_key().alias("session_id"),
        times.seoul_time("session_start").alias("session_start_kst"),
    )


SESSIONIZE_OTHER_SOURCE_SQL = f"""
WITH usable AS {sql.valid_events_sql("(SELECT *, '' AS category_code FROM events)", "date_trunc('second', ts)")}
SELECT event_id, user_id, event_time_utc, event_date, session_id, session_start_kst
FROM {sql.sessionize_sql("usable", 43200)}"""


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show session boundaries with each event's preceding gap, new-session flag and session sequence number.

    `gap_seconds` is null for a user's first event. Among events in the same second, one gets the gap
    and the rest get 0. Each user's sessions are numbered from 1.
    """
    return pauses.annotate_event_gaps(read_events(spark, data_dir))


EVENT_GAPS_SQL = f"""{sql.WITH_SESSIONS}
SELECT user_id, event_time_utc, pause AS gap_seconds, (pause IS NULL OR pause >= 300)::INT AS is_new_session,
       dense_rank() OVER (PARTITION BY user_id ORDER BY start_t) AS session_seq
FROM clicks"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session with its duration, activity, revenue, and entry and exit products.

    This much smaller table supports most session-level analysis. `revenue` sums finite purchase
    prices. Products with the same timestamp are ordered by ID.
    """
    return visits.summarize_sessions(usable_events(read_export(spark, data_dir)))


SESSION_SUMMARY_SQL = f"""{sql.WITH_SESSIONS}
SELECT session_id, user_id, session_start_kst, arg_max(event_time_kst, t) AS session_end_kst,
       max(t) - min(t) AS duration_seconds, count(*) AS events, count(*) FILTER (event_type = 'view') AS view_events,
       count(*) FILTER (event_type = 'cart') AS cart_events,
       count(*) FILTER (event_type = 'purchase') AS purchase_events,
       count(DISTINCT product_id) AS products, {sql.REVENUE} AS revenue,
       first(product_id ORDER BY t, product_id) FILTER (product_id IS NOT NULL) AS entry_product_id,
       last(product_id ORDER BY t, product_id) FILTER (product_id IS NOT NULL) AS exit_product_id
FROM clicks GROUP BY ALL"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with session count, active days, time spent and revenue.

    Used for segmentation and customer value analysis. Time spent is the sum of session durations,
    each measured from first to last event.
    """
    return visits.profile_users(read_events(spark, data_dir))


USER_PROFILES_SQL = f"""{sql.WITH_SESSIONS}
SELECT user_id, min(event_date) AS first_date, max(event_date) AS last_date, count(DISTINCT event_date) AS active_days,
       count(DISTINCT session_id) AS sessions, count(*) AS events,
       (SELECT sum(seconds)::BIGINT FROM visits WHERE user_id = clicks.user_id) AS session_seconds,
       count(*) FILTER (event_type = 'purchase') AS purchases, {sql.REVENUE} AS revenue
FROM clicks GROUP BY user_id"""


def weekly_session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly bounce rate and exact session duration percentiles.

    Sessions are assigned to the week they start in, and a bounce is a single-event session. Bots
    inflate the mean, so the percentiles better reflect human behavior.
    """
    return visits.session_lengths(read_events(spark, data_dir))


WEEKLY_SESSION_LENGTHS_SQL = f"""{sql.WITH_SESSIONS}
SELECT week_start_kst, count(*) AS sessions, avg((events = 1)::INT) AS bounce_rate, avg(seconds) AS mean_seconds,
       list_sort(list(seconds))[(50 * sessions + 99) // 100] AS p50_seconds,
       list_sort(list(seconds))[(90 * sessions + 99) // 100] AS p90_seconds,
       list_sort(list(seconds))[(99 * sessions + 99) // 100] AS p99_seconds
FROM visits GROUP BY week_start_kst"""


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and durations for session gaps from one minute to twelve hours.

    Returns one row per candidate gap to show how sensitive the reports are to this setting.
    """
    return pauses.gap_sweep(read_events(spark, data_dir))


SESSION_GAP_SWEEP_SQL = f"""{sql.WITH_EVENTS},
tried AS (SELECT user_id, t, unnest([1, 5, 15, 30, 60, 360, 720]) AS gap_minutes FROM usable)
SELECT gap_minutes, count(*) AS sessions, count(*) FILTER (events = 1) AS single_event_sessions,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM (SELECT gap_minutes, session_id, count(*) AS events, max(t) - min(t) AS seconds
      FROM {sql.sessionize_sql("tried", "gap_minutes * 60", "gap_minutes, user_id")} GROUP BY ALL)
GROUP BY ALL"""


def pause_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of inter-event gaps with power-of-two buckets.

    A good session gap lies in the trough between the within-session and between-session modes.
    `bucket_seconds` is the bucket's lower bound: 0 or a power of two.
    """
    return pauses.histogram(read_events(spark, data_dir))


PAUSE_HISTOGRAM_SQL = f"""{sql.WITH_SESSIONS},
buckets AS (SELECT (1::BIGINT << range) // 2 AS bucket_seconds FROM range(45))
SELECT bucket_seconds, count(*) AS pauses, count(DISTINCT user_id) AS users,
       sum(count(*)) OVER (ORDER BY bucket_seconds) / sum(count(*)) OVER () AS cumulative_share
FROM clicks JOIN buckets ON pause >= bucket_seconds AND pause < greatest(2 * bucket_seconds, 1) GROUP BY 1"""


def source_session_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare derived sessions with the source's session tokens by week.

    Shows how reliably the tokens could replace gap-based sessionization. Each session is classified as
    'no_token', 'several_tokens', 'shared_token' (also used in another of the user's sessions) or 'same'
    (a one-to-one match).
    """
    return visits.token_agreement(read_events(spark, data_dir))


SOURCE_SESSION_AGREEMENT_SQL = f"""{sql.WITH_SESSIONS},
held AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, user_session) AS holders
    FROM (SELECT DISTINCT user_id, session_id, user_session FROM clicks WHERE user_session <> ''))
SELECT week_start_kst,
       CASE WHEN tokens IS NULL THEN 'no_token' WHEN tokens > 1 THEN 'several_tokens'
            WHEN most_holders > 1 THEN 'shared_token' ELSE 'same' END AS agreement,
       count(*) AS sessions, sum(events)::BIGINT AS events
FROM visits
LEFT JOIN (SELECT session_id, count(*) AS tokens, max(holders) AS most_holders FROM held GROUP BY ALL)
USING (session_id)
GROUP BY ALL"""


def sessions_across_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that span multiple days and are therefore counted more than once in reports.

    These explain why daily or weekly session counts sum to more than the distinct total.
    `later_events` counts events after the session's first day.
    """
    return visits.multi_day_sessions(read_events(spark, data_dir))


SESSIONS_ACROSS_MIDNIGHT_SQL = f"""{sql.WITH_SESSIONS}
SELECT session_id, min(event_date) AS first_date, max(event_date) AS last_date, count(DISTINCT event_date) AS day_count,
       count(DISTINCT week_start_kst) AS week_count, count(*) AS events,
       count(*) FILTER (event_date > session_start_kst::DATE) AS later_events
FROM clicks GROUP BY ALL HAVING day_count > 1"""


def daily_load_edge_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incorrect session IDs from daily incremental loads, with and without a one-day lookback.

    A session that started before a load's input window gets a new ID. Returns one row per date and
    `lookback_days` (0 or 1) to show whether the lookback is worth its cost.
    """
    return visits.count_day_boundary_errors(read_events(spark, data_dir))


DAILY_LOAD_EDGE_ERRORS_SQL = f"""{sql.WITH_SESSIONS},
seen AS (
    SELECT user_id, t, event_date, session_id AS true_id, unnest([0, 1, 1]) AS lookback_days,
           event_date + unnest([0, 0, 1]) AS load_day
    FROM clicks)
SELECT event_date, lookback_days, count(*) AS events, count(*) FILTER (session_id <> true_id) AS wrong_events,
       count(DISTINCT true_id) FILTER (session_id <> true_id) AS wrong_sessions
FROM {sql.sessionize_sql("seen", user="load_day, lookback_days, user_id")} WHERE event_date = load_day GROUP BY ALL"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour.

    Useful for capacity planning. A session is open from its first event through its last, inclusive;
    `peak_at_kst` is the first second at which the hourly peak was reached.
    """
    return visits.concurrency(read_events(spark, data_dir))


PEAK_CONCURRENT_SESSIONS_SQL = f"""{sql.WITH_SESSIONS},
moments AS (
    SELECT *, {sql.seoul_time_sql("make_timestamp(t * 1000000)")} AS moment, count(*) OVER (PARTITION BY t) AS open
    FROM (SELECT session_id, unnest(generate_series(start_t, end_t)) AS t FROM visits))
SELECT date_trunc('hour', moment) AS hour_kst, count(DISTINCT session_id) AS open_sessions, max(open) AS peak_sessions,
       arg_min(moment, (-open, t)) AS peak_at_kst
FROM moments GROUP BY ALL"""
