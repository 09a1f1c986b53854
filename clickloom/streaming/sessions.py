"""Incremental sessionization of streaming events, which may arrive out of order or arbitrarily late.

Sessions are stored as a changelog. Each batch inserts new sessions with weight 1 and retracts those
it extends, re-keys or merges with weight -1. A batch therefore writes only the affected sessions,
and change feed consumers can tell which published IDs are no longer valid.

The table is partitioned by session start week, with a separate partition for the few sessions longer
than a day. Each batch reads only the partitions that could hold sessions near its events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions import times
from clickloom.operators.events import usable_events
from clickloom.operators.sessions import (
    link_spans,
    merge_linked_spans,
    build_slot_spans,
)
from clickloom.operators.visits import session_columns
from clickloom.parameters import DEFAULT_GAP_MINUTES, gap_seconds
from clickloom.sources.scratch import materialized_batch
from clickloom.streaming.change_table import ChangeTable
from clickloom.streaming.runtime import StreamConfig

SESSION_VERSION_COLUMNS = ("user_id", "session_start", "session_end", "events")
SPAN_COLUMNS = ("user_id", "first_second", "last_second", "events")

PARTITION_SECONDS = times.WEEK
LONG_SECONDS, LONG_PART = times.DAY, "long"


def start_sessions(
    raw: DataFrame,
    folder: str,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Start a query that sessionizes `raw` and maintains the session table in `folder`."""
    max_gap_seconds = gap_seconds(gap_minutes) - 1
    table = ChangeTable(raw.sparkSession, folder, SESSION_VERSION_COLUMNS)

    def write_session_changes(events: DataFrame, batch_id: int) -> None:
        with materialized_batch(
            raw.sparkSession,
            build_slot_spans(events, gap_minutes).select(*SPAN_COLUMNS),
        ) as spans:
            manifest = table.manifest_before(batch_id)
            partitions = (
                _candidate_partitions(spans, max_gap_seconds) if manifest else []
            )
            existing_sessions = table.net(
                table.changes_in(manifest, partitions).join(
                    spans, "user_id", "left_semi"
                )
            )
            table.add_changes(
                table.net(
                    _compute_session_changes(existing_sessions, spans, gap_minutes)
                ),
                batch_id,
                manifest,
                partitions,
            )

    return table.fill(
        usable_events(raw).select("user_id", "event_second"),
        pace,
        write_session_changes,
    )


def _candidate_partitions(spans: DataFrame, max_gap_seconds: int) -> list[str]:
    """Return the partitions that may contain a session within `max_gap_seconds` of a span."""
    bounds = (
        F.col("first_second") - max_gap_seconds - LONG_SECONDS,
        F.col("last_second") + max_gap_seconds,
    )
    ranges = (
        spans.select(
            *(times.period_number(bound, PARTITION_SECONDS) for bound in bounds)
        )
        .distinct()
        .collect()
    )
    return [
        LONG_PART,
        *{
            str(partition)
            for first, last in ranges
            for partition in range(first, last + 1)
        },
    ]


def _compute_session_changes(
    sessions: DataFrame, spans: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return retractions for `sessions` and inserts for the result of merging them with the new `spans`."""
    is_long = F.col("session_end") - F.col("session_start") > LONG_SECONDS
    partition = F.when(is_long, LONG_PART).otherwise(
        times.period_number("session_start", PARTITION_SECONDS).cast("string")
    )
    merged = merge_linked_spans(
        link_spans(spans.union(sessions.select(*SESSION_VERSION_COLUMNS)), gap_minutes)
    )
    return merged.withColumns({"part": partition, "weight": F.lit(1)}).unionByName(
        sessions.withColumn("weight", F.lit(-1))
    )


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current sessions, including those still open."""
    return (
        ChangeTable(spark, folder, SESSION_VERSION_COLUMNS)
        .current()
        .select(*session_columns(), "events")
    )


def read_session_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the change feed of session inserts (`weight` 1) and retractions (`weight` -1) for each `batch`."""
    return (
        ChangeTable(spark, folder, SESSION_VERSION_COLUMNS)
        .feed()
        .select("batch", "weight", *session_columns(), "events")
    )
