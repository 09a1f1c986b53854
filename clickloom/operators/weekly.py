"""Weekly active users (WAU) and weekly active sessions, counted exactly.

Weeks start on Monday in Seoul. An event belongs to its own day, so a session that crosses a week's
edge counts in both weeks, and the first and last week of a range may be partial.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import shop, times
from clickloom.operators.events import filter_date_range
from clickloom.operators.sessions import link_spans, session_spans, build_slot_spans
from clickloom.operators.skew import spread
from clickloom.parameters import DEFAULT_GAP_MINUTES, DayRange

ROBOT_SESSION_SECONDS = 4 * times.HOUR

SEGMENT = ("department", "event_type")
BREAKDOWNS = {
    "both": SEGMENT,
    "department": ("department",),
    "event_type": ("event_type",),
    "total": (),
}


def with_week(rows: DataFrame) -> DataFrame:
    """Add `week`, the Monday of each row's `event_date`."""
    return rows.withColumn("week", times.week_start("event_date"))


def format_weekly_report(weeks: DataFrame) -> DataFrame:
    """Present rows with a `week` as a report: `week_start_kst` comes first and ascends."""
    others = [name for name in weeks.columns if name != "week"]
    return weeks.select(times.week_label(), *others).orderBy("week_start_kst")


def weekly_users(rows: DataFrame, days: DayRange | None = None) -> DataFrame:
    """`wau_users` per week, from events or from the session table."""
    weeks = with_week(filter_date_range(rows, days)).groupBy("week")
    return format_weekly_report(
        weeks.agg(F.count_distinct("user_id").alias("wau_users"))
    )


def weekly_sessions(table: DataFrame, days: DayRange | None = None) -> DataFrame:
    """`wau_sessions` per week, from the session table."""
    weeks = with_week(filter_date_range(table, days)).groupBy("week")
    return format_weekly_report(
        weeks.agg(F.count_distinct("session_id").alias("wau_sessions"))
    )


def weekly_activity_from_table(
    table: DataFrame, days: DayRange | None = None
) -> DataFrame:
    """`wau_users` and `wau_sessions` per week, in one scan of the session table."""
    return _count_users_and_sessions(filter_date_range(table, days), "session_id")


def weekly_activity(
    events: DataFrame,
    days: DayRange | None = None,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """`wau_users` and `wau_sessions` per week, straight from events. `days` applies after forming sessions."""
    spans = filter_date_range(
        session_spans(events, gap_minutes, by=["event_date"]), days
    )
    return _count_users_and_sessions(spans, "session_start")


def _count_users_and_sessions(rows: DataFrame, session: str) -> DataFrame:
    """A session has one user, so counting by user first gives both distinct counts without copying any row."""
    user_weeks = (
        with_week(rows)
        .groupBy("user_id", "week")
        .agg(F.count_distinct(session).alias("sessions"))
    )
    return format_weekly_report(
        user_weeks.groupBy("week").agg(
            F.count("*").alias("wau_users"), F.sum("sessions").alias("wau_sessions")
        )
    )


def with_sessions_per_user(report: DataFrame) -> DataFrame:
    """Add the average number of visits of an active user to a weekly report."""
    return report.withColumn(
        "sessions_per_user", F.col("wau_sessions") / F.col("wau_users")
    )


def weekly_activity_without_robots(
    events: DataFrame,
    robot_session_seconds: int = ROBOT_SESSION_SECONDS,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Weekly users and sessions of people, beside the number of robots and their events.

    One session of at least `robot_session_seconds` makes a user a robot in every week.
    """
    user_weeks = (
        session_spans(with_week(events), gap_minutes, by=["week"])
        .groupBy("user_id", "week")
        .agg(
            F.count_distinct("session_start").alias("sessions"),
            F.sum("events").alias("events"),
            F.max(F.col("last_second") - F.col("session_start")).alias("longest"),
        )
        .withColumn(
            "robot",
            F.max("longest").over(Window.partitionBy("user_id"))
            >= robot_session_seconds,
        )
    )
    robot = F.col("robot")
    return format_weekly_report(
        user_weeks.groupBy("week").agg(
            F.count_if(~robot).alias("wau_users"),
            F.sum(F.when(robot, 0).otherwise(F.col("sessions"))).alias("wau_sessions"),
            F.count_if(robot).alias("robot_users"),
            F.sum(F.when(robot, F.col("events")).otherwise(0)).alias("robot_events"),
        )
    )


def weekly_activity_by_segment(
    events: DataFrame,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    row_count: int | None = None,
) -> DataFrame:
    """Weekly users and sessions by department, by event type, by both and in total.

    Subtotals are distinct counts, not sums. A column that a `breakdown` does not group by holds 'all'.
    A rough `row_count` of the events sizes the tasks; without it there is one for each shuffle partition.
    """
    segmented = with_week(events).withColumns(
        {
            "department": shop.department(),
            "event_type": F.coalesce("event_type", F.lit(shop.UNKNOWN)),
        }
    )

    def group(breakdown: str) -> Column:
        values = (
            (F.col(name) if name in BREAKDOWNS[breakdown] else F.lit("all")).alias(name)
            for name in SEGMENT
        )
        return F.struct(F.lit(breakdown).alias("breakdown"), *values)

    # Cutting sessions at a week's edge changes no weekly count. It leaves a task only one week of a user's spans,
    # and all that follows up to the last sum stays in that task.
    slots = spread(
        build_slot_spans(segmented, gap_minutes, by=["week", *SEGMENT]),
        "user_id",
        "week",
        row_count=row_count,
    )
    spans = link_spans(slots, gap_minutes, within=["week"])
    return (
        spans.select(
            "user_id",
            "week",
            "session_start",
            F.inline(F.array(*map(group, BREAKDOWNS))),
        )
        .groupBy("user_id", "week", "breakdown", *SEGMENT)
        .agg(F.count_distinct("session_start").alias("sessions"))
        .groupBy("week", "breakdown", *SEGMENT)
        .agg(F.count("*").alias("wau_users"), F.sum("sessions").alias("wau_sessions"))
        .select(times.week_label(), "breakdown", *SEGMENT, "wau_users", "wau_sessions")
    )
