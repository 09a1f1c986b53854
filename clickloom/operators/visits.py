"""Session metrics: activity summaries, durations and sessions that cross day boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import shop, times
from clickloom.operators.sessions import (
    SESSION,
    attach_sessions,
    find_sessions,
    session_spans,
)
from clickloom.operators.weekly import format_weekly_report
from clickloom.parameters import DEFAULT_GAP_MINUTES

LENGTH_PERCENTILES = (50, 90, 99)


def session_start_week() -> Column:
    """Return the `week` in which a session starts."""
    return times.week_start(times.seoul_date("session_start")).alias("week")


def session_columns() -> list[Column | str]:
    """Return the output columns that identify a session: its ID, user, and start and end in Seoul time."""
    return [
        shop.session_key().alias("session_id"),
        "user_id",
        times.seoul_time("session_start").alias("session_start_kst"),
        times.seoul_time("session_end").alias("session_end_kst"),
    ]


def events_per_session_day(table: DataFrame) -> DataFrame:
    """Count session table rows per day and session."""
    return table.groupBy("event_date", "session_id").agg(F.count("*").alias("events"))


def summarize_sessions(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Return one row per session with its duration, event counts by type, revenue, and entry and exit products."""
    event_counts = {
        "events": F.count("*"),
        "view_events": F.count_if(shop.is_event_type(shop.VIEW)),
        "cart_events": F.count_if(shop.is_event_type(shop.CART)),
        "purchase_events": F.count_if(shop.is_event_type(shop.PURCHASE)),
    }
    session_products = (
        attach_sessions(events, gap_minutes)
        .groupBy(*SESSION, "product_id")
        .agg(
            F.min("event_second").alias("first_second"),
            F.max("event_second").alias("last_second"),
            F.sum(shop.revenue()).alias("revenue"),
            *(count.alias(name) for name, count in event_counts.items()),
        )
    )

    def build_product_sort_key(time_col: str) -> Column:
        return F.when(F.col("product_id").isNotNull(), F.struct(time_col, "product_id"))

    measures = {
        **{name: F.sum(name) for name in event_counts},
        "products": F.count("product_id"),
        "revenue": F.sum("revenue"),
        "entry_product_id": F.min(build_product_sort_key("first_second"))["product_id"],
        "exit_product_id": F.max(build_product_sort_key("last_second"))["product_id"],
    }
    return (
        session_products.groupBy(*SESSION)
        .agg(
            F.max("last_second").alias("session_end"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(*session_columns(), _duration().alias("duration_seconds"), *measures)
    )


def _duration() -> Column:
    return F.col("session_end") - F.col("session_start")


def profile_users(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Return one row per user with active days, sessions, events, total session time, purchases and revenue."""
    spans = session_spans(
        events,
        gap_minutes,
        by=["event_date"],
        purchases=F.count_if(shop.is_event_type(shop.PURCHASE)),
        revenue=F.sum(shop.revenue()),
    )
    is_session_start = F.col("first_second") == F.col("session_start")
    active_seconds = (
        F.col("last_second")
        - F.col("first_second")
        + F.when(is_session_start, 0).otherwise(F.col("pause_before"))
    )
    return spans.groupBy("user_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_if(is_session_start).alias("sessions"),
        F.sum("events").alias("events"),
        F.sum(active_seconds).alias("session_seconds"),
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
    )


def session_lengths(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Compute session count, bounce rate, and mean and exact percentile durations by session start week.

    Percentiles are computed from a histogram with one row per distinct duration, regardless of session count.
    """
    histogram = (
        find_sessions(events, gap_minutes)
        .groupBy(session_start_week(), _duration().alias("seconds"))
        .agg(
            F.count("*").alias("alike"),
            F.count_if(F.col("events") == 1).alias("bounces"),
        )
        .withColumn(
            "at_most",
            F.sum("alike").over(Window.partitionBy("week").orderBy("seconds")),
        )
        .withColumn("in_week", F.sum("alike").over(Window.partitionBy("week")))
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("at_most") * 100 >= F.col("in_week") * percent
        return F.min(F.when(reaches_percentile, F.col("seconds"))).alias(
            f"p{percent}_seconds"
        )

    return format_weekly_report(
        histogram.groupBy("week").agg(
            F.sum("alike").alias("sessions"),
            (F.sum("bounces") / F.sum("alike")).alias("bounce_rate"),
            (F.sum(F.col("seconds") * F.col("alike")) / F.sum("alike")).alias(
                "mean_seconds"
            ),
            *map(percentile, LENGTH_PERCENTILES),
        )
    )


def token_agreement(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Count weekly sessions and events by how the computed sessions match the source's session tokens.

    Each session is classified as 'no_token', 'several_tokens', 'shared_token' (its only token also
    appears in another of the user's sessions) or 'same' (a one-to-one match).
    """
    events_with_token = events.withColumn("token", shop.source_session_token())
    sessions = (
        session_spans(
            events_with_token,
            gap_minutes,
            token=F.min("token"),
            greatest_token=F.max("token"),
        )
        .groupBy(*SESSION)
        .agg(
            F.min("token").alias("token"),
            F.max("greatest_token").alias("greatest_token"),
            F.max("last_second").alias("session_end"),
            F.sum("events").alias("events"),
        )
    )
    token_ranges = events_with_token.groupBy("user_id", "token").agg(
        F.min("event_second").alias("first_use"),
        F.max("event_second").alias("last_use"),
    )
    is_shared_token = (F.col("first_use") < F.col("session_start")) | (
        F.col("last_use") > F.col("session_end")
    )
    agreement = (
        F.when(F.col("token").isNull(), "no_token")
        .when(F.col("token") != F.col("greatest_token"), "several_tokens")
        .when(is_shared_token, "shared_token")
        .otherwise("same")
    )
    return (
        sessions.join(token_ranges, ["user_id", "token"], "left")
        .groupBy(times.week_label(session_start_week()), agreement.alias("agreement"))
        .agg(F.count("*").alias("sessions"), F.sum("events").alias("events"))
    )


def _session_days(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Return one row per session and day with its `events` count and `age` in days since the session started."""
    return (
        session_spans(events, gap_minutes, by=["event_date"])
        .groupBy(*SESSION, "event_date")
        .agg(F.sum("events").alias("events"))
        .withColumn("age", F.datediff("event_date", times.seoul_date("session_start")))
    )


def multi_day_sessions(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Return sessions with events on multiple Seoul dates, which daily and weekly reports can count more than once."""
    return (
        _session_days(events, gap_minutes)
        .groupBy(*SESSION)
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("*").alias("day_count"),
            F.count_distinct(times.week_start("event_date")).alias("week_count"),
            F.sum("events").alias("events"),
            F.sum(F.when(F.col("age") > 0, F.col("events"))).alias("later_events"),
        )
        .filter(F.col("day_count") > 1)
        .select(shop.session_key().alias("session_id"), "*")
        .drop(*SESSION)
    )


def count_day_boundary_errors(
    events: DataFrame,
    lookback_days: Sequence[int] = (0, 1),
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Count the events and sessions per day that would get an incorrect session ID in a single-day load.

    Such a load also reads the previous `lookback_days` days. It truncates exactly the sessions that
    started before that lookback window, so the counts can be derived without running the load.
    """
    is_truncated = F.col("age") > F.col("lookback_days")
    return (
        _session_days(events, gap_minutes)
        .withColumn("lookback_days", F.explode(F.lit(list(lookback_days))))
        .groupBy("event_date", "lookback_days")
        .agg(
            F.sum("events").alias("events"),
            F.sum(F.when(is_truncated, F.col("events")).otherwise(0)).alias(
                "wrong_events"
            ),
            F.count_if(is_truncated).alias("wrong_sessions"),
        )
    )


def concurrency(events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Compute open sessions, peak concurrency and the first second of that peak for each Seoul hour.

    Sessions are split at hour boundaries, so the sweep line runs independently for each hour.
    """
    start = F.col("session_start")
    end = F.col("session_end")
    hour_start = F.col("hour_start")
    first_hour = start - F.pmod(times.seoul_second(start), times.HOUR)
    # A local hour repeats when daylight saving time ends. Count a session open in both occurrences only once.
    should_count = (start >= hour_start) | (
        times.seoul_second(hour_start) != times.seoul_second(hour_start - times.HOUR)
    )
    deltas = F.array(
        F.struct(
            F.greatest(start, hour_start).alias("second"),
            F.lit(1).alias("step"),
            should_count.alias("counts"),
        ),
        F.struct(
            (end + 1).alias("second"),
            F.lit(-1).alias("step"),
            F.lit(False).alias("counts"),
        ),
    )
    return (
        find_sessions(events, gap_minutes)
        .withColumn(
            "hour_start", F.explode(F.sequence(first_hour, end, F.lit(times.HOUR)))
        )
        .select(hour_start, F.inline(deltas))
        .filter(F.col("second") < hour_start + times.HOUR)
        .groupBy(hour_start, "second")
        .agg(F.sum("step").alias("change"), F.count_if("counts").alias("opened"))
        .withColumn(
            "open",
            F.sum("change").over(Window.partitionBy(hour_start).orderBy("second")),
        )
        .groupBy(times.seoul_time(hour_start).alias("hour_kst"))
        .agg(
            F.sum("opened").alias("open_sessions"),
            F.max("open").alias("peak_sessions"),
            times.seoul_time(
                F.min_by("second", F.struct(-F.col("open"), "second"))
            ).alias("peak_at_kst"),
        )
    )
