"""Session table maintenance: catalog recovery, resessionization and file compaction."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.events import stored_events
from clickloom.operators.runs import COMPACT, RESESSIONIZE
from clickloom.operators.sessions import to_session_table_rows, attach_sessions
from clickloom.operators.skew import with_row_index
from clickloom.parameters import gap_seconds
from clickloom.plans.upkeep import MaintenanceJob
from clickloom.sources.catalog import CatalogTable
from clickloom.sources.day_folder import (
    ROWS_PER_FILE,
    coalesce_per_day,
    filter_days,
    read_days,
    rewrite_days,
    list_stored_days,
)
from clickloom.sources.scratch import checkpoint


def restore_catalog(
    spark: SparkSession, table: CatalogTable, table_path: str
) -> DataFrame:
    """Rebuild a missing or incomplete catalog entry from the data files alone, and return the table."""
    table.create_if_missing(spark, table_path)
    table.register_partitions(spark, table_path)
    return table.read(spark)


def resessionize(
    spark: SparkSession,
    table_path: str,
    gap_minutes: int,
    ledger_path: str | None = None,
    table: CatalogTable | None = None,
) -> None:
    """Recompute sessions from stored rows with a new gap in a `MaintenanceJob` run. An interruption loses no rows."""
    gap_seconds(gap_minutes)
    job = MaintenanceJob(spark, table_path, ledger_path, table)
    with job.run(
        RESESSIONIZE,
        sorted({*list_stored_days(spark, table_path), *job.gaps_by_day}),
        gap_minutes,
    ):
        events_df = with_row_index(stored_events(read_days(spark, table_path)))
        rewrite_days(
            to_session_table_rows(attach_sessions(events_df, gap_minutes, by_day=True)),
            table_path,
            gathered=True,
        )


def daily_file_stats(spark: SparkSession, table_path: str) -> DataFrame:
    """Count the data `files` and `events` in each date partition."""
    grouped_by_day = (
        read_days(spark, table_path)
        .select("event_date", "_metadata.file_name")
        .groupBy("event_date")
    )
    return grouped_by_day.agg(
        F.count_distinct("file_name").alias("files"), F.count("*").alias("events")
    )


def compact(
    spark: SparkSession,
    table_path: str,
    rows_per_file: int = ROWS_PER_FILE,
    ledger_path: str | None = None,
    table: CatalogTable | None = None,
) -> DataFrame:
    """Compact date partitions that have more files than their row count requires, in a `MaintenanceJob` run.

    Return the `daily_file_stats` from before compaction. Rows are unchanged, and an interruption loses none.
    """
    if rows_per_file <= 0:
        raise ValueError(f"rows_per_file must be above 0, not {rows_per_file}")
    with MaintenanceJob(spark, table_path, ledger_path, table).run(COMPACT):
        initial_stats_df = checkpoint(daily_file_stats(spark, table_path))
        partition_stats = initial_stats_df.select(
            F.unix_date("event_date"), "files", "events"
        ).collect()
        target_file_counts = {
            day: target_count
            for day, file_count, event_count in partition_stats
            if file_count > (target_count := math.ceil(event_count / rows_per_file))
        }
        if target_file_counts:
            compacted_df = coalesce_per_day(
                filter_days(read_days(spark, table_path), target_file_counts),
                target_file_counts,
            )
            rewrite_days(compacted_df, table_path, rows_per_file, gathered=True)
    return initial_stats_df
