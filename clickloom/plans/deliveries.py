"""Merge late-arriving events into the session table, rewriting only the affected date partitions."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import times
from clickloom.operators.copies import find_new_rows
from clickloom.operators.events import EVENT_KEY_COLUMNS, stored_events, usable_events
from clickloom.operators.late import relink_spans
from clickloom.operators.runs import MERGE
from clickloom.operators.sessions import (
    SLOT,
    to_session_table_rows,
    existing_session_spans,
    build_slot_spans,
    with_slot,
)
from clickloom.parameters import gap_seconds
from clickloom.plans.upkeep import MaintenanceJob
from clickloom.sources.catalog import CatalogTable
from clickloom.sources.day_folder import (
    read_partitioned_by_day,
    filter_days,
    read_days,
    rewrite_days,
    filter_unexpired,
)
from clickloom.sources.scratch import materialize_and_measure

log = logging.getLogger(__name__)

# Maximum number of session renames to broadcast. Above this, the affected partitions are shuffled.
BROADCAST_RENAMES = 2_000_000


def merge_deliveries(
    deliveries_df: DataFrame, table_path: str, gap_minutes: int | None = None
) -> None:
    """Merge source rows one delivery at a time, in `delivery_no` order."""
    for delivery_no in sorted(
        deliveries_df.agg(F.collect_set("delivery_no")).first()[0]
    ):
        merge_delivery(
            deliveries_df.filter(F.col("delivery_no") == delivery_no),
            table_path,
            gap_minutes,
        )


def merge_delivery(
    raw_df: DataFrame,
    table_path: str,
    gap_minutes: int | None = None,
    ledger_path: str | None = None,
    table: CatalogTable | None = None,
    inputs: Sequence[str] = (),
) -> int:
    """Deduplicate `raw_df`, insert its new events in a `MaintenanceJob` run, and return the number inserted.

    Sessions whose start shifts or that get merged receive new IDs, so the result matches a single load
    of all events. The session gap comes from the ledger; a conflicting `gap_minutes` is rejected before
    any write. The merge is idempotent and skips events on expired days.
    `inputs` is recorded in the ledger as the source of `raw_df`.
    """
    job = MaintenanceJob(raw_df.sparkSession, table_path, ledger_path, table)
    gap_minutes = job.gap_in_force(gap_minutes)
    delivered_df = filter_unexpired(usable_events(raw_df), table_path)
    row_count, days = delivered_df.agg(
        F.count("*"), F.sort_array(F.collect_set("event_date"))
    ).first()
    with job.run(MERGE, days, gap_minutes, inputs):
        stored_df = stored_events(read_days(raw_df.sparkSession, table_path))
        new_events_df = find_new_rows(
            delivered_df,
            stored_df.filter(F.col("event_date").isin(days)),
            EVENT_KEY_COLUMNS,
            row_count,
        )
        inserted_count = _add_events(new_events_df, stored_df, table_path, gap_minutes)
    log.info(
        "%d of %d delivered events were new to %s",
        inserted_count,
        row_count,
        table_path,
    )
    return inserted_count


def _add_events(
    events_df: DataFrame, table: DataFrame, table_path: str, gap_minutes: int
) -> int:
    max_idle_seconds = gap_seconds(gap_minutes) - 1
    new_events_df, event_metrics = materialize_and_measure(
        events_df.withColumn("event_date", times.seoul_date("event_second")),
        "new-events",
        events=F.count(F.lit(1)),
        nearby=_day_ranges(
            F.col("event_second") - max_idle_seconds,
            F.col("event_second") + max_idle_seconds,
        ),
    )
    if event_metrics["events"]:
        links_df, link_metrics = _link_with_stored(
            new_events_df,
            table,
            _expand_day_ranges(event_metrics["nearby"]),
            gap_minutes,
        )
        updated_df = _update_stored_sessions(
            read_partitioned_by_day(table, link_metrics["days"]),
            links_df,
            link_metrics["renames"],
        )
        rewrite_days(
            to_session_table_rows(
                updated_df.unionByName(
                    _assign_sessions_to_new_events(new_events_df, links_df, gap_minutes)
                )
            ),
            table_path,
            gathered=True,
        )
    return event_metrics["events"]


def _day_ranges(first_second: Column, last_second: Column) -> Column:
    """Aggregate time intervals into their distinct pairs of start and end day numbers."""
    days = F.array(
        times.seoul_day_number(first_second), times.seoul_day_number(last_second)
    )
    return F.collect_set(F.when(first_second.isNotNull(), days))


def _expand_day_ranges(ranges: list[list[int]]) -> set[int]:
    return {day for first, last in ranges for day in range(first, last + 1)}


def _link_with_stored(
    new_events_df: DataFrame, table: DataFrame, days: set[int], gap_minutes: int
) -> tuple[DataFrame, dict]:
    """Return the `session_start` for each span of new events and each day of a renamed session.

    Also return metrics with the affected `days` and the number of `renames`. Only the stored `days` near
    new events are read, unless a renamed session may extend past them; then later days are read too.
    """
    new_spans_df = build_slot_spans(new_events_df, gap_minutes, by=["event_date"])
    renamed_span_end = F.when(F.col("old_start").isNotNull(), F.col("last_second"))

    def build_links(stored_df: DataFrame) -> tuple[DataFrame, dict]:
        stored_spans_df = existing_session_spans(
            stored_df.join(
                new_events_df.select("user_id").distinct(), "user_id", "left_semi"
            ),
            by=["event_date"],
        )
        return materialize_and_measure(
            relink_spans(stored_spans_df, new_spans_df, gap_minutes).filter(
                ~F.col("old_start").eqNullSafe(F.col("session_start"))
            ),
            "session-links",
            days=F.collect_set(F.unix_date("event_date")),
            renames=F.count("old_start"),
            onward=_day_ranges(
                renamed_span_end, renamed_span_end + gap_seconds(gap_minutes) - 1
            ),
        )

    links_df, metrics = build_links(filter_days(table, days))
    if unread_days := _expand_day_ranges(metrics["onward"]) - days:
        day = F.unix_date("event_date")
        links_df, metrics = build_links(
            table.filter(day.isin(sorted(days)) | (day >= min(unread_days)))
        )
    return links_df, metrics


def _update_stored_sessions(
    stored_df: DataFrame, links_df: DataFrame, rename_count: int
) -> DataFrame:
    """Update the `session_start` of stored events, keeping them partitioned by day."""
    renames_df = links_df.filter(F.col("old_start").isNotNull()).select(
        "user_id", "old_start", "event_date", "session_start"
    )
    use_broadcast = rename_count <= BROADCAST_RENAMES
    updated_df = (
        stored_df.withColumnRenamed("session_start", "old_start")
        .join(
            F.broadcast(renames_df) if use_broadcast else renames_df,
            ["user_id", "old_start", "event_date"],
            "left",
        )
        .withColumn("session_start", F.coalesce("session_start", "old_start"))
        .drop("old_start")
    )
    return updated_df if use_broadcast else updated_df.hint("rebalance", "event_date")


def _assign_sessions_to_new_events(
    new_events_df: DataFrame, links_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Assign a session to each new event and partition the result by day."""
    session_starts_df = links_df.filter(F.col("old_start").isNull()).select(
        *SLOT, "event_date", "session_start"
    )
    sessionized_df = with_slot(new_events_df, gap_minutes).join(
        session_starts_df, [*SLOT, "event_date"]
    )
    return sessionized_df.drop("slot").hint("rebalance", "event_date")
