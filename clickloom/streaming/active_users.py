"""Exact active user counts, updated incrementally from an event stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions import times
from clickloom.operators.events import usable_events
from clickloom.schemas import DELIVERY_SCHEMA
from clickloom.streaming.runtime import (
    BatchTable,
    StreamConfig,
    first_seen_in_batch,
    batch_timestamp,
    start,
)

MAX_LATENESS_SECONDS = 48 * times.HOUR
WINDOW_SECONDS = times.HOUR
SLIDE_SECONDS = 15 * 60


def _count_table(spark: SparkSession, folder: str, period_type: str) -> BatchTable:
    return BatchTable(
        spark, folder, f"period {period_type}, new_users bigint, events_so_far bigint"
    )


def _start_count_stream(
    events: DataFrame, table: BatchTable, pace: StreamConfig
) -> StreamingQuery:
    """Write the new user count and cumulative event count for each `period` updated by a micro-batch.

    State is keyed by period and user, with an extra null-user key that tracks each period's total.
    """
    state_updates = (
        events.select(
            "period", F.explode(F.array("user_id", F.lit(None))).alias("user_id")
        )
        .select("*", batch_timestamp())
        .groupBy("period", "user_id")
        .agg(
            (F.col("user_id").isNotNull() & first_seen_in_batch()).alias("new_user"),
            F.count("*").alias("events"),
        )
    )
    aggs = (
        F.count_if("new_user").alias("new_users"),
        F.max("events").alias("events_so_far"),
    )
    return table.fill(
        state_updates,
        pace,
        lambda batch_df, batch_id: table.add(
            batch_df.groupBy("period").agg(*aggs), batch_id
        ),
    )


def _read_counts(table: BatchTable) -> DataFrame:
    return (
        table.read()
        .groupBy("period")
        .agg(F.sum("new_users").alias("users"), F.max("events_so_far").alias("events"))
    )


def start_weekly_users(
    raw: DataFrame, folder: str, pace: StreamConfig = StreamConfig()
) -> StreamingQuery:
    """Stream weekly user and event counts to `folder`. There is no watermark, so late events are always counted."""
    events = usable_events(raw).select(
        times.week_start("event_date").alias("period"), "user_id"
    )
    return _start_count_stream(
        events, _count_table(raw.sparkSession, folder, "date"), pace
    )


def read_weekly_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current `wau_users` and `events` counts for each week."""
    counts = _read_counts(_count_table(spark, folder, "date"))
    return counts.select(
        times.week_label("period"), F.col("users").alias("wau_users"), "events"
    )


def _is_on_time() -> Column:
    """Check that the event time is at most 48 hours before `delivered_at`, and not after it."""
    delay_micros = (
        times.epoch_micros("delivered_at") - F.col("event_second") * 1_000_000
    )
    return delay_micros.between(0, MAX_LATENESS_SECONDS * 1_000_000)


def start_sliding_users(
    deliveries: DataFrame, folder: str, pace: StreamConfig = StreamConfig()
) -> StreamingQuery:
    """Stream user and on-time event counts to `folder`, over one-hour windows sliding every 15 minutes.

    There is no watermark, so on-time events are counted regardless of processing time or arrival order.
    """
    last_start = F.col("event_second") - F.pmod("event_second", SLIDE_SECONDS)
    window_starts = F.sequence(
        last_start - (WINDOW_SECONDS - SLIDE_SECONDS), last_start, F.lit(SLIDE_SECONDS)
    )
    events = (
        usable_events(deliveries)
        .filter(_is_on_time())
        .select(F.explode(window_starts).alias("start"), "user_id")
        .select(F.timestamp_seconds("start").alias("period"), "user_id")
    )
    return _start_count_stream(
        events, _count_table(deliveries.sparkSession, folder, "timestamp_ltz"), pace
    )


def read_sliding_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current `users` and `events` counts for each sliding window."""
    counts = _read_counts(_count_table(spark, folder, "timestamp_ltz"))
    return counts.select(
        times.seoul_time(F.unix_seconds("period")).alias("window_start_kst"),
        "users",
        "events",
    )


def start_untimely_events(
    deliveries: DataFrame, folder: str, pace: StreamConfig = StreamConfig()
) -> StreamingQuery:
    """Append the late and future-dated events excluded by `start_sliding_users` to Parquet in `folder`."""
    rejected_events = (
        usable_events(deliveries).filter(~_is_on_time()).select(*deliveries.columns)
    )
    return start(
        deliveries.sparkSession,
        rejected_events.writeStream.format("parquet").option("path", folder),
        folder,
        pace,
    )


def read_out_of_window_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected late and future-dated events as originally delivered."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(folder)
