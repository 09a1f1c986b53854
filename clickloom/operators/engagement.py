"""Engagement metrics: daily, rolling and hourly active users, retention, growth and streaks.

Each operator first aggregates events to one row per user and day, week or hour. Subsequent per-user
work is therefore bounded by the number of periods, not by the user's event volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import times
from clickloom.operators.events import build_date_spine, filter_date_range
from clickloom.operators.weekly import format_weekly_report, with_week
from clickloom.parameters import DayRange

TRAILING_DAYS = (1, 7, 28)

# An hour can trigger an alert only if the median user count for its weekday and hour reaches this threshold.
MIN_BASELINE_USERS = 5
SPIKE_FACTOR = 2.0
DROP_FACTOR = 0.25


def daily_activity(table: DataFrame) -> DataFrame:
    """Count events, users, active sessions and started sessions for each day in the session table."""
    is_start_date = F.col("session_start_kst").cast("date") == F.col("event_date")
    return (
        table.groupBy("event_date", "user_id", "session_id")
        .agg(F.count("*").alias("events"), F.max(is_start_date).alias("started"))
        .groupBy("event_date")
        .agg(
            F.sum("events").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count("*").alias("sessions"),
            F.count_if("started").alias("started_sessions"),
        )
    )


def rolling_lookback_range(days: DayRange) -> DayRange:
    """Return the input date range that `rolling_users` needs, including the lookback."""
    return DayRange(days.first - timedelta(days=max(TRAILING_DAYS) - 1), days.last)


def rolling_users(events: DataFrame, days: DayRange) -> DataFrame:
    """Return exact 1-, 7- and 28-day active user counts and stickiness (1-day / 28-day) for each day in `days`.

    Each active day represents its user until their next active day. Active days are counted by the length
    of that interval, so only the counts, not individual users, are exploded across the following days.
    """
    max_window_days = max(TRAILING_DAYS)
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    recency_counts = (
        filter_date_range(
            events.select("user_id", "event_date").distinct(),
            rolling_lookback_range(days),
        )
        .withColumn(
            "stands_days",
            F.least(F.datediff(next_active_date, "event_date"), F.lit(max_window_days)),
        )
        .groupBy("event_date", "stands_days")
        .agg(F.count("*").alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stands_days") - 1)))
        .select(F.date_add("event_date", "age").alias("event_date"), "age", "users")
    )
    rolling_counts = [
        F.sum(F.when(F.col("age") < window_days, F.col("users")).otherwise(0)).alias(
            f"users_{window_days}d"
        )
        for window_days in TRAILING_DAYS
    ]
    return (
        filter_date_range(recency_counts, days)
        .unionByName(
            build_date_spine(events.sparkSession, days), allowMissingColumns=True
        )
        .groupBy("event_date")
        .agg(*rolling_counts)
        .withColumn("stickiness", F.try_divide("users_1d", f"users_{max_window_days}d"))
    )


def _user_weeks(events: DataFrame) -> DataFrame:
    return with_week(events).select("user_id", "week").distinct()


def retention(events: DataFrame) -> DataFrame:
    """Compute weekly cohort retention: how many of each week's new users are active 0, 1, 2 ... weeks later."""
    return (
        _user_weeks(events)
        .withColumn("cohort", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            F.col("cohort").cast("string").alias("cohort_week"),
            (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("users"))
        .withColumn(
            "cohort_users", F.max("users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("users") / F.col("cohort_users"))
    )


def growth_accounting(events: DataFrame) -> DataFrame:
    """Count each week's new, retained, returning and churned users, relative to the previous week."""
    days_since_active = F.datediff(
        "week", F.lag("week").over(Window.partitionBy("user_id").orderBy("week"))
    )
    counts = (
        _user_weeks(events)
        .withColumn("days_away", days_since_active)
        .groupBy("week", "days_away")
        .count()
    )
    # Copy each week's counts to the next week as the baseline for its churn.
    current_and_prior = counts.select(
        F.posexplode(F.array("week", F.date_add("week", 7))).alias("weeks_ago", "week"),
        "days_away",
        "count",
    )

    def count_users(weeks_ago: int, condition: Column | bool = True) -> Column:
        return F.sum(
            F.when(
                (F.col("weeks_ago") == weeks_ago) & condition, F.col("count")
            ).otherwise(0)
        )

    retained = count_users(0, F.col("days_away") == 7)
    return format_weekly_report(
        current_and_prior.groupBy("week").agg(
            count_users(0).alias("wau_users"),
            count_users(0, F.col("days_away").isNull()).alias("new_users"),
            retained.alias("retained_users"),
            count_users(0, F.col("days_away") > 7).alias("returned_users"),
            (count_users(1) - retained).alias("lost_users"),
        )
    )


def active_days_per_week(events: DataFrame) -> DataFrame:
    """Return each week's distribution of users by number of active days, from one to seven."""
    weekday_bit = F.expr("shiftleft(1, weekday(event_date))")
    return (
        with_week(events)
        .groupBy("week", "user_id")
        .agg(F.bit_count(F.bit_or(weekday_bit)).alias("active_days"))
        .groupBy(times.week_label(), "active_days")
        .agg(F.count("*").alias("users"))
        .withColumn(
            "user_share",
            F.col("users") / F.sum("users").over(Window.partitionBy("week_start_kst")),
        )
    )


def streaks(events: DataFrame) -> DataFrame:
    """Return each user's streaks of consecutive active days, with the number of inactive days before each."""
    day_window = Window.partitionBy("user_id").orderBy("event_date")
    previous_end = F.lag("last_date").over(
        Window.partitionBy("user_id").orderBy("first_date")
    )
    return (
        events.select("user_id", "event_date")
        .distinct()
        .withColumn(
            "streak", F.unix_date("event_date") - F.row_number().over(day_window)
        )
        .groupBy("user_id", "streak")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("*").cast("int").alias("streak_days"),
        )
        .withColumn("idle_days_before", F.datediff("first_date", previous_end) - 1)
        .drop("streak")
    )


def traffic_alerts(events: DataFrame, days: DayRange) -> DataFrame:
    """Count users per hour (Seoul time) in `days`, flagging spikes and drops against the weekday-and-hour median."""
    hour = times.period_number(times.seoul_second("event_second"), times.HOUR).alias(
        "hour"
    )
    hourly_users = (
        filter_date_range(events, days)
        .groupBy(hour)
        .agg(F.count_distinct("user_id").alias("users"))
    )
    midnight = F.unix_date("event_date").cast("long") * 24
    hour_spine = build_date_spine(events.sparkSession, days).select(
        F.explode(F.sequence(midnight, midnight + 23)).alias("hour"),
        F.lit(0).alias("users"),
    )
    users = F.col("users")
    baseline = F.col("usual_users")
    alert = (
        F.when(baseline < MIN_BASELINE_USERS, "none")
        .when(users > SPIKE_FACTOR * baseline, "spike")
        .when(users < DROP_FACTOR * baseline, "drop")
        .otherwise("none")
    )
    return (
        hourly_users.union(hour_spine)
        .groupBy("hour")
        .agg(F.sum("users").alias("users"))
        .withColumn(
            "usual_users",
            F.median("users").over(Window.partitionBy(F.pmod("hour", 7 * 24))),
        )
        .select(
            times.seconds_to_ntz(F.col("hour") * times.HOUR).alias("hour_kst"),
            users,
            baseline,
            alert.alias("alert"),
        )
    )
