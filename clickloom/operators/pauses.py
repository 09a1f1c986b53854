"""Analysis of pauses (the time between a user's consecutive events) for tuning the session gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import times
from clickloom.operators.sessions import (
    SLOT,
    link_spans,
    is_new_session,
    session_spans,
    build_slot_spans,
    with_slot,
)
from clickloom.operators.skew import ROWS_PER_BLOCK, repeat_rows
from clickloom.parameters import DEFAULT_GAP_MINUTES

SWEEP_GAPS_MINUTES = (1, 5, 15, 30, 60, 360, 720)


def find_pauses(events: DataFrame) -> DataFrame:
    """Return all pauses with `user_id`, the later event's `event_date`, duration (`seconds`) and count (`pauses`).

    The count exceeds 1 only for zero-length pauses between events in the same second. Events are
    aggregated per user and hour into at most 3,600 distinct seconds, so only each hour's first and
    last second are needed in the per-user window.
    """
    hourly_spans = build_slot_spans(
        events,
        60,
        by=["event_date"],
        active=F.sort_array(F.collect_set("event_second")),
    )
    durations = F.expr(
        "transform(slice(active, 2, size(active)), (second, before) -> second - active[before])"
    )
    within_hour_pauses = hourly_spans.filter(F.col("events") > 1).select(
        "user_id",
        "event_date",
        F.explode(durations).alias("seconds"),
        F.lit(1).alias("pauses"),
    )
    # Derive the bounds from `active` too, so both sides of the union share one scan and one shuffle.
    span_bounds = hourly_spans.select(
        "user_id",
        "event_date",
        F.array_min("active").alias("first_second"),
        F.array_max("active").alias("last_second"),
        (F.col("events") - F.size("active")).alias("ties"),
    )
    unpivot_expr = F.expr("stack(2, pause_before, 1L, 0L, ties) AS (seconds, pauses)")
    cross_hour_and_zero_pauses = link_spans(span_bounds).select(
        "user_id", "event_date", unpivot_expr
    )
    return within_hour_pauses.unionByName(
        cross_hour_and_zero_pauses.filter("seconds IS NOT NULL AND pauses > 0")
    )


def histogram(events: DataFrame) -> DataFrame:
    """Count pauses and distinct users in duration buckets starting at 0 and each power of two, with cumulative share."""
    bucket = F.when(
        F.col("seconds") > 0, F.expr("shiftleft(1L, length(bin(seconds)) - 1)")
    ).otherwise(0)
    bucket_counts = (
        find_pauses(events)
        .groupBy(bucket.alias("bucket_seconds"))
        .agg(
            F.sum("pauses").alias("pauses"), F.count_distinct("user_id").alias("users")
        )
    )
    # There are at most 64 buckets, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("bucket_seconds")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bucket_counts.withColumn(
        "cumulative_share",
        F.sum("pauses").over(cumulative_window) / F.sum("pauses").over(total_window),
    )


def annotate_event_gaps(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Return one row per event with the preceding `gap_seconds`, a new-session flag and the session sequence number.

    When a user has several events in the same second, one gets the preceding gap and the others get 0.
    """
    session_start_flag = (F.col("first_second") == F.col("session_start")).cast("int")
    session_seq = F.sum(session_start_flag).over(
        Window.partitionBy("user_id").orderBy("first_second")
    )
    spans = session_spans(events, gap_minutes).select(
        *SLOT, "pause_before", session_seq.alias("session_seq")
    )
    counts_per_second = with_slot(
        events.groupBy("user_id", "event_second").count(), gap_minutes
    ).join(spans, list(SLOT), "left")
    previous_second = F.lag("event_second").over(
        Window.partitionBy(*SLOT).orderBy("event_second")
    )
    # Explode up to ROWS_PER_BLOCK events per second within the partition. Only the overflow is shuffled again.
    first_block_rows = (
        counts_per_second.withColumn(
            "gap_seconds",
            F.coalesce(F.col("event_second") - previous_second, "pause_before"),
        )
        .withColumn(
            "copy",
            F.explode(F.sequence(F.lit(1), F.least("count", F.lit(ROWS_PER_BLOCK)))),
        )
        .withColumn(
            "gap_seconds", F.when(F.col("copy") == 1, F.col("gap_seconds")).otherwise(0)
        )
    )
    overflow_rows = repeat_rows(
        counts_per_second, F.col("count") - ROWS_PER_BLOCK, "copy"
    ).withColumn("gap_seconds", F.lit(0))
    return first_block_rows.unionByName(overflow_rows).select(
        "user_id",
        times.seconds_to_ntz("event_second").alias("event_time_utc"),
        "gap_seconds",
        is_new_session(F.col("gap_seconds"), gap_minutes)
        .cast("int")
        .alias("is_new_session"),
        "session_seq",
    )


def gap_sweep(
    events: DataFrame, gaps_minutes: Sequence[int] = SWEEP_GAPS_MINUTES
) -> DataFrame:
    """Compute session counts and duration statistics for each candidate session gap.

    A span built with the smallest gap lies within one session for every larger gap, so a single pass is enough.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_second")
    spans = build_slot_spans(events, min(gaps_minutes)).withColumns(
        {
            "before": F.col("first_second") - F.lag("last_second").over(user_window),
            "after": F.lead("first_second").over(user_window) - F.col("last_second"),
        }
    )

    def build_session_stats(gap_minutes: int) -> Column:
        starts_session = is_new_session(F.col("before"), gap_minutes)
        session_start = F.max(F.when(starts_session, F.col("first_second"))).over(
            user_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.struct(
            F.lit(gap_minutes).alias("gap_minutes"),
            is_new_session(F.col("after"), gap_minutes).alias("ends"),
            (starts_session & (F.col("events") == 1)).alias("single"),
            (F.col("last_second") - session_start).alias("seconds"),
        )

    return (
        spans.select(
            F.array(*map(build_session_stats, sorted(set(gaps_minutes)))).alias(
                "per_gap"
            )
        )
        .select(F.inline("per_gap"))
        .filter("ends")
        .groupBy("gap_minutes")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("single").alias("single_event_sessions"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
