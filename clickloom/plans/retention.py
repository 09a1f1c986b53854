"""Data retention and user erasure: remove expired partitions and the rows of users on an erasure list.

Both jobs rewrite or retire date partitions and return the table's `leftovers`. Rows are removed from
the table immediately, but stay on disk until the table's owner deletes those directories.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.runs import ERASE, EXPIRE
from clickloom.operators.weekly import format_weekly_report, with_week
from clickloom.parameters import DayRange, parse_day
from clickloom.plans.upkeep import MaintenanceJob
from clickloom.sources.catalog import CatalogTable
from clickloom.sources.day_folder import (
    EXPIRED_FOLDER,
    get_retention_cutoff,
    leftovers,
    read_days,
    retire_days,
    rewrite_days,
    list_stored_days,
    filter_unexpired,
)
from clickloom.sources.filesystem import SharedPath, whole_or_nothing
from clickloom.sources.scratch import ScratchSpace, create_small_dataframe

# A fully expired week has one row of counts with a null user ID. A partially expired week has one row per session.
SUMMARY = "week date, user_id bigint, session_id string, expired_events bigint, users bigint, sessions bigint"

# Maximum number of users in an erasure list to broadcast. Larger lists use a shuffle join.
BROADCAST_USERS = 4_000_000


def expire_days(
    spark: SparkSession,
    table_path: str,
    keep_from: date | str,
    ledger_path: str | None = None,
    table: CatalogTable | None = None,
) -> list[SharedPath]:
    """Expire partitions before `keep_from` in a `MaintenanceJob` run. No load, merge or backfill can restore them.

    A summary that keeps `weekly_history` exact is first written atomically. The expired rows are ignored
    from then on, so interrupting the job at any point and rerunning it does not change any counts.
    """
    keep_from = parse_day(keep_from, "the first day to keep")
    job = MaintenanceJob(spark, table_path, ledger_path, table)
    last_day = keep_from - timedelta(days=1)
    first_day = min(
        last_day,
        job.first_requested_day or last_day,
        *list_stored_days(spark, table_path),
    )
    with job.run(EXPIRE, DayRange(first_day, last_day)):
        previous_cutoff = get_retention_cutoff(spark, table_path) or date.min
        if keep_from > previous_cutoff:
            with whole_or_nothing(
                _summary_folder(spark, table_path, keep_from)
            ) as staging_path:
                _build_expired_summary(spark, table_path, keep_from).write.parquet(
                    str(staging_path)
                )
        cutoff = max(keep_from, previous_cutoff)
        retire_days(
            spark,
            table_path,
            [day for day in list_stored_days(spark, table_path) if day < cutoff],
        )
    return leftovers(spark, table_path)


def weekly_history(table: DataFrame, table_path: str) -> DataFrame:
    """Return weekly `stored_events` and `expired_events`, with exact `wau_users` and `wau_sessions` across both."""
    stored_sessions_df = _sessions_by_week(
        filter_unexpired(table, table_path), "stored_events"
    )
    weekly_df = _week_totals(
        stored_sessions_df.unionByName(
            _read_expired_summary(table.sparkSession, table_path),
            allowMissingColumns=True,
        )
    )
    return format_weekly_report(
        weekly_df.withColumnsRenamed({"users": "wau_users", "sessions": "wau_sessions"})
    )


def erase_users(
    users: DataFrame,
    table_path: str,
    ledger_path: str | None = None,
    table: CatalogTable | None = None,
) -> list[SharedPath]:
    """Delete all rows for the given `user_id`s in a `MaintenanceJob` run, leaving other rows unchanged.

    Only partitions containing those users are rewritten, and any left empty are retired. Null, duplicate
    and unknown IDs are ignored. If the job is interrupted, rerun it; no other user's rows are lost.
    """
    spark = users.sparkSession
    with MaintenanceJob(spark, table_path, ledger_path, table).run(ERASE), ScratchSpace(
        spark, "erasure"
    ) as scratch:
        erasure_df, user_count = scratch.store_and_count(
            users.select("user_id", F.lit(True).alias("listed")).distinct()
        )
        erasure_df = (
            F.broadcast(erasure_df) if user_count <= BROADCAST_USERS else erasure_df
        )
        stored_df = read_days(spark, table_path)
        grouped_by_day = (
            stored_df.select("user_id", "event_date")
            .distinct()
            .join(erasure_df, "user_id", "left")
            .groupBy("event_date")
        )
        daily_counts = grouped_by_day.agg(
            F.count("listed").alias("erased"), F.count("*").alias("users")
        ).collect()
        if days_to_rewrite := [
            row.event_date for row in daily_counts if 0 < row.erased < row.users
        ]:
            retained_df = stored_df.filter(
                F.col("event_date").isin(days_to_rewrite)
            ).join(erasure_df, "user_id", "anti")
            rewrite_days(retained_df.select(*stored_df.columns), table_path)
        retire_days(
            spark,
            table_path,
            [row.event_date for row in daily_counts if row.erased == row.users],
        )
    return leftovers(spark, table_path)


def _summary_folder(
    spark: SparkSession, table_path: str, keep_from: date
) -> SharedPath:
    return SharedPath(spark, table_path) / EXPIRED_FOLDER / f"before={keep_from}"


def _read_expired_summary(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the cumulative summary of all expired partitions."""
    if keep_from := get_retention_cutoff(spark, table_path):
        return spark.read.schema(SUMMARY).parquet(
            str(_summary_folder(spark, table_path, keep_from))
        )
    return create_small_dataframe(spark, [], SUMMARY)


def _build_expired_summary(
    spark: SparkSession, table_path: str, keep_from: date
) -> DataFrame:
    expiring_df = filter_unexpired(read_days(spark, table_path), table_path).filter(
        F.col("event_date") < keep_from
    )
    sessions_df = _sessions_by_week(expiring_df, "expired_events")
    summary_df = _read_expired_summary(spark, table_path).unionByName(
        sessions_df, allowMissingColumns=True
    )
    is_fully_expired = F.date_add("week", 7) <= keep_from
    return summary_df.filter(~is_fully_expired).unionByName(
        _week_totals(summary_df.filter(is_fully_expired)), allowMissingColumns=True
    )


def _sessions_by_week(table: DataFrame, events: str) -> DataFrame:
    return (
        with_week(table)
        .groupBy("week", "user_id", "session_id")
        .agg(F.count("*").alias(events))
    )


def _week_totals(rows: DataFrame) -> DataFrame:
    """Compute weekly event, user and session totals from a mix of session-level and pre-aggregated rows."""
    event_sums = [
        F.nvl(F.sum(name), F.lit(0)).alias(name)
        for name in rows.columns
        if name.endswith("_events")
    ]
    return (
        rows.groupBy("week", "user_id")
        .agg(
            *event_sums,
            F.nvl(F.sum("users"), F.lit(1)).alias("users"),
            F.nvl(F.sum("sessions"), F.count_distinct("session_id")).alias("sessions"),
        )
        .groupBy("week")
        .agg(
            *event_sums,
            F.sum("users").alias("users"),
            F.sum("sessions").alias("sessions"),
        )
    )
