"""Active users and sessions by week, day and hour."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import engagement, weekly
from clickloom.queries import definitions as sql
from clickloom.queries.dataset import REPORT_DAYS, read_events, read_table


def wau_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of active users for each week of the reporting period.

    Any event makes a user active. Weeks start on Monday in Seoul time and are sorted in ascending order;
    the first and last may be partial.
    """
    return weekly.weekly_users(read_events(spark, data_dir, days=REPORT_DAYS))


WAU_BY_USER_SQL = f"""{sql.WITH_EVENTS}
SELECT week_start_kst, count(DISTINCT user_id) AS wau_users
FROM usable WHERE {sql.IN_REPORT_DAYS} GROUP BY ALL ORDER BY 1"""


def wau_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of active sessions for each week of the reporting period.

    This counts visits, whereas `wau_by_user` counts visitors. A session that crosses a week boundary
    counts in both weeks.
    """
    return weekly.weekly_activity(read_events(spark, data_dir), REPORT_DAYS).drop(
        "wau_users"
    )


WAU_BY_SESSION_SQL = f"""{sql.WITH_SESSIONS}
SELECT week_start_kst, count(DISTINCT session_id) AS wau_sessions
FROM clicks WHERE {sql.IN_REPORT_DAYS} GROUP BY ALL ORDER BY 1"""


def weekly_sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly user and session counts with the average number of sessions per active user.

    The ratio shows whether traffic growth comes from more users or from more frequent visits.
    """
    return weekly.with_sessions_per_user(
        weekly.weekly_activity(read_events(spark, data_dir), REPORT_DAYS)
    )


WEEKLY_SESSIONS_PER_USER_SQL = f"""{sql.WITH_SESSIONS}
SELECT week_start_kst, count(DISTINCT user_id) AS wau_users, count(DISTINCT session_id) AS wau_sessions,
       wau_sessions / wau_users AS sessions_per_user
FROM clicks WHERE {sql.IN_REPORT_DAYS} GROUP BY week_start_kst ORDER BY 1"""


def wau_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly users and sessions by department and event type, with distinct-count subtotals.

    Distinct counts are not additive, so each week has four `breakdown` levels: 'both', 'department',
    'event_type' and 'total'. Rolled-up dimensions have the value 'all'.
    """
    row_count = read_table(spark, data_dir, "shop_events").count()
    return weekly.weekly_activity_by_segment(
        read_events(spark, data_dir), row_count=row_count
    )


WAU_BY_SEGMENT_SQL = f"""{sql.WITH_SESSIONS}
SELECT week_start_kst, ['both', 'department', 'event_type', 'total'][grouping(aisle, kind) + 1] AS breakdown,
       coalesce(aisle, 'all') AS department, coalesce(kind, 'all') AS event_type,
       count(DISTINCT user_id) AS wau_users, count(DISTINCT session_id) AS wau_sessions
FROM (SELECT week_start_kst, department AS aisle, coalesce(event_type, 'unknown') AS kind, user_id, session_id
      FROM clicks)
GROUP BY week_start_kst, CUBE (aisle, kind)"""


def wau_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly users and sessions excluding bots, and report bot traffic separately.

    Four hours of activity without a five-minute gap is implausible for a human, so a single such
    session flags the account as a bot in all weeks.
    """
    return weekly.weekly_activity_without_robots(read_events(spark, data_dir))


WAU_WITHOUT_ROBOTS_SQL = f"""{sql.WITH_SESSIONS}
SELECT week_start_kst, count(DISTINCT user_id) FILTER (NOT robot) AS wau_users,
       count(DISTINCT session_id) FILTER (NOT robot) AS wau_sessions,
       count(DISTINCT user_id) FILTER (robot) AS robot_users, count(*) FILTER (robot) AS robot_events
FROM (SELECT *, user_id IN (SELECT user_id FROM visits WHERE seconds >= 14400) AS robot FROM clicks) GROUP BY ALL"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 1-, 7- and 28-day active users and stickiness for each day of the reporting period.

    These exact counts update daily, unlike calendar-week counts. `stickiness` is the ratio of daily to
    28-day active users. Days with no events are included.
    """
    events_df = read_events(
        spark, data_dir, days=engagement.rolling_lookback_range(REPORT_DAYS)
    )
    return engagement.rolling_users(events_df, REPORT_DAYS)


ROLLING_ACTIVE_USERS_SQL = f"""{sql.WITH_EVENTS},
days AS (SELECT DATE '2019-10-01' + range::INT AS day FROM range(61)),
active AS (SELECT DISTINCT user_id, event_date AS active_on FROM usable)
SELECT day AS event_date, count(DISTINCT user_id) FILTER (active_on = day) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on > day - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       users_1d / nullif(users_28d, 0) AS stickiness
FROM days LEFT JOIN active ON active_on BETWEEN day - 27 AND day GROUP BY day"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention: how many of each week's new users are active in later weeks.

    A user's cohort is the week of their first event. There is one row per cohort and `weeks_since` value
    with at least one active user. Users count even if they were inactive in the intervening weeks.
    """
    return engagement.retention(read_events(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""{sql.WITH_EVENTS},
members AS (SELECT user_id, min(week_start_kst) AS cohort_week FROM usable GROUP BY ALL),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL)
SELECT cohort_week, ((week_start_kst::DATE - cohort_week::DATE) // 7)::INT AS weeks_since,
       count(DISTINCT user_id) AS users, cohort_users, users / cohort_users AS retention
FROM usable JOIN members USING (user_id) JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 4"""


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the weekly change in active users into new, retained, returned and lost users.

    Retained and lost users were active in the previous week; returned users were last active before that.
    Weekly active users equal the previous week's total plus new and returned users, minus lost users.
    """
    return engagement.growth_accounting(read_events(spark, data_dir))


WEEKLY_GROWTH_ACCOUNTING_SQL = f"""{sql.WITH_EVENTS},
active AS (SELECT DISTINCT user_id, week_start_kst::DATE AS week FROM usable),
now AS (SELECT *, week = min(week) OVER (PARTITION BY user_id) AS is_new FROM active),
before AS (SELECT user_id, week + 7 AS week, true AS was_active FROM active)
SELECT strftime(week, '%Y-%m-%d') AS week_start_kst, count(is_new) AS wau_users, count(*) FILTER (is_new) AS new_users,
       count(is_new) FILTER (was_active) AS retained_users,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS returned_users,
       count(*) FILTER (is_new IS NULL) AS lost_users
FROM now FULL JOIN before USING (user_id, week) GROUP BY ALL"""


def weekly_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly distribution of users by number of active days.

    This separates regular users from one-time visitors, whom the weekly count treats alike. Shares sum
    to 1 within each week.
    """
    return engagement.active_days_per_week(read_events(spark, data_dir))


WEEKLY_ACTIVE_DAYS_SQL = f"""{sql.WITH_EVENTS}
SELECT week_start_kst, active_days, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY week_start_kst) AS user_share
FROM (SELECT week_start_kst, user_id, count(DISTINCT event_date)::INT AS active_days FROM usable GROUP BY ALL)
GROUP BY 1, 2"""


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's streaks of consecutive active days and the gaps between them.

    There is one row per streak, including single-day streaks, to help identify regular use and lapses.
    `idle_days_before` is null for a user's first streak.
    """
    return engagement.streaks(read_events(spark, data_dir))


ACTIVITY_STREAKS_SQL = f"""{sql.WITH_EVENTS},
days AS (
    SELECT *, event_date - lag(event_date) OVER (PARTITION BY user_id ORDER BY event_date) - 1 AS idle
    FROM (SELECT DISTINCT user_id, event_date FROM usable))
SELECT user_id, min(event_date) AS first_date, max(event_date) AS last_date, count(*)::INT AS streak_days,
       max(nullif(idle, 0))::INT AS idle_days_before
FROM (SELECT *, count(nullif(idle, 0)) OVER (PARTITION BY user_id ORDER BY event_date) AS breaks FROM days)
GROUP BY user_id, breaks"""


def hourly_traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly active users with the median for the same weekday and hour to detect outages and surges.

    When the median is at least 5, a count above twice the median is a 'spike' and one below a quarter
    of it is a 'drop'. Hours with no events are included.
    """
    return engagement.traffic_alerts(
        read_events(spark, data_dir, days=REPORT_DAYS), REPORT_DAYS
    )


HOURLY_TRAFFIC_ALERTS_SQL = f"""{sql.WITH_EVENTS},
hours AS (
    SELECT range AS hour_kst, count(DISTINCT user_id) AS users
    FROM range(TIMESTAMP '2019-10-01', TIMESTAMP '2019-12-01', INTERVAL 1 HOUR)
    LEFT JOIN usable ON range = date_trunc('hour', event_time_kst) GROUP BY ALL)
SELECT *, CASE WHEN usual_users >= 5 AND users > 2 * usual_users THEN 'spike'
               WHEN usual_users >= 5 AND users < usual_users / 4 THEN 'drop' ELSE 'none' END AS alert
FROM (SELECT *, median(users) OVER (PARTITION BY dayofweek(hour_kst), hour(hour_kst)) AS usual_users FROM hours)"""
