"""Session table storage: Snappy Parquet with one `event_date=yyyy-MM-dd` partition per day (Seoul time).

A table supports one writer at a time. Directories with a leading underscore, such as the ledger's
`_jobs`, can be stored next to the partitions because Spark ignores them when listing data files.

The library never drops partitions from a caller's table. An expired or emptied partition is *retired*
(soft-deleted) instead: it is excluded from reads, and `leftovers` lists its directory for cleanup.
"""

import logging
import math
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickloom.schemas import TABLE_SCHEMA
from clickloom.sources.filesystem import OwnedFolder, SharedPath

log = logging.getLogger(__name__)

REWRITES_FOLDER = "_rewrites"
STAGED_ROWS = "rows"
READY_MARK = "READY"
DONE_MARK = "DONE"
RETIRED_MARK = "_RETIRED"

ROWS_PER_FILE = 4_000_000

# Files compress best when rows are clustered by session and sessions are in chronological order.
ROW_ORDER = ("event_date", "session_start_kst", "user_id", "event_time_utc")

# Stores summaries of expired partitions, in a subdirectory named after the first retained date.
EXPIRED_FOLDER = "_expired"


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at `path` without a catalog. Filters on `event_date` use partition pruning."""
    df = spark.read.schema(TABLE_SCHEMA).parquet(path)
    retired_days = list_retired_days(spark, path)
    return df.filter(~F.col("event_date").isin(retired_days)) if retired_days else df


def list_stored_days(spark: SparkSession, path: str) -> list[date]:
    """Return the sorted partition dates, excluding retired partitions."""
    days = map(
        date.fromisoformat, SharedPath(spark, path).partition_values("event_date")
    )
    return sorted(set(days) - set(list_retired_days(spark, path)))


def list_retired_days(spark: SparkSession, path: str) -> list[date]:
    markers = SharedPath(spark, path).glob(f"event_date=*/{RETIRED_MARK}")
    return [
        date.fromisoformat(marker.parent.name.removeprefix("event_date="))
        for marker in markers
    ]


def retire_days(spark: SparkSession, path: str, days: Collection[date]) -> None:
    """Soft-delete partitions by adding a marker file. Overwriting a partition clears its marker."""
    table_path = SharedPath(spark, path)
    for day in days:
        (table_path / f"event_date={day}/{RETIRED_MARK}").touch()


def get_retention_cutoff(spark: SparkSession, path: str) -> date | None:
    """Return the date before which all partitions have expired, or None if none have."""
    cutoffs = (SharedPath(spark, path) / EXPIRED_FOLDER).partition_values("before")
    return date.fromisoformat(cutoffs[-1]) if cutoffs else None


def filter_unexpired(rows: DataFrame, path: str) -> DataFrame:
    """Filter out rows dated before the retention cutoff of the table at `path`."""
    cutoff = get_retention_cutoff(rows.sparkSession, path)
    return rows if cutoff is None else rows.filter(F.col("event_date") >= cutoff)


def leftovers(spark: SparkSession, path: str) -> list[SharedPath]:
    """List obsolete directories: retired partitions, old rewrite staging data and superseded summaries.

    They are safe to delete whenever no job is writing to the table.
    """
    table_path = SharedPath(spark, path)
    retired_dirs = [
        table_path / f"event_date={day}" for day in list_retired_days(spark, path)
    ]
    staging_dirs = [
        stage
        for stage in (table_path / REWRITES_FOLDER).children()
        if not (stage / READY_MARK).exists()
    ]
    return (
        retired_dirs
        + staging_dirs
        + (table_path / EXPIRED_FOLDER).glob("before=*")[:-1]
    )


def register_temp_view(spark: SparkSession, path: str, view_name: str) -> DataFrame:
    """Register the table at `path` as a temporary view and return it."""
    read_days(spark, path).createOrReplaceTempView(view_name)
    return spark.table(view_name)


def filter_days(table: DataFrame, epoch_days: Collection[int]) -> DataFrame:
    """Filter to the given dates, expressed as days since 1970-01-01. Other partitions are pruned."""
    return table.filter(F.unix_date("event_date").isin(sorted(epoch_days)))


def read_partitioned_by_day(table: DataFrame, epoch_days: Collection[int]) -> DataFrame:
    """Like `filter_days`, with at most one day per Spark partition and no shuffle. Requires at least one day."""
    return _union_all([filter_days(table, [day]) for day in sorted(epoch_days)])


def coalesce_per_day(table: DataFrame, files_per_day: Mapping[int, int]) -> DataFrame:
    """Coalesce each given epoch day to at most its target partition count, without a shuffle. Keeps all rows."""
    daily_dfs = [
        filter_days(table, [day]).coalesce(num_files)
        for day, num_files in files_per_day.items()
    ]
    # Include the remainder even if it is empty: Spark runs a union of only single-partition inputs as one task.
    remaining_df = table.filter(
        ~F.unix_date("event_date").isin(list(files_per_day)).eqNullSafe(True)
    )
    return _union_all([*daily_dfs, remaining_df])


def write_days(rows: DataFrame, path: str, gathered: bool = False) -> int:
    """Overwrite only the date partitions present in `rows` and return the number of rows written.

    The write is idempotent. Partitions with no incoming rows are unchanged, and rows for expired
    dates are dropped. Set `gathered` to skip the shuffle if the input is already partitioned by day.
    """
    finish_rewrites(rows.sparkSession, path)
    observation = Observation()
    _overwrite_days(
        _rebalance_by_day(filter_unexpired(rows, path), gathered).observe(
            observation, F.count(F.lit(1)).alias("rows")
        ),
        path,
    )
    return observation.get["rows"]


def rewrite_days(
    rows: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    gathered: bool = False,
) -> None:
    """Like `write_days`, but crash-safe for rows read from the table itself, which have no other copy.

    Spark overwrites a partition by deleting it and then moving the new files in, so a crash in between
    would lose data. The rows are therefore fully staged under the table directory first. If the run fails
    after staging, `finish_rewrites` completes it from the staged data; if it fails earlier, the table is unchanged.

    The staged data is partitioned by day, so publishing it needs no shuffle. Each partition gets no
    more files than `rows_per_file` requires.
    """
    stage = OwnedFolder(
        SharedPath(rows.sparkSession, path) / REWRITES_FOLDER, "rewrite"
    )
    try:
        sorted_df = _rebalance_by_day(rows, gathered).sortWithinPartitions(*ROW_ORDER)
        sorted_df.write.partitionBy("event_date").parquet(
            str(stage / STAGED_ROWS), compression="zstd"
        )
    except BaseException:
        stage.remove()
        raise
    (stage / READY_MARK).touch()
    _publish_staged_days(rows.sparkSession, stage, path, rows_per_file)
    stage.remove()


def finish_rewrites(spark: SparkSession, path: str) -> None:
    """Complete any interrupted rewrites. Call this before reading the table in order to modify it."""
    for stage in (SharedPath(spark, path) / REWRITES_FOLDER).children():
        if (stage / READY_MARK).exists() and not (stage / DONE_MARK).exists():
            _publish_staged_days(spark, stage, path)
            log.warning(
                "completed an interrupted rewrite of %s; its copy %s is no longer needed",
                path,
                stage,
            )


def _publish_staged_days(
    spark: SparkSession,
    stage: SharedPath,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    staged_df = read_days(spark, str(stage / STAGED_ROWS))
    daily_counts = (
        staged_df.groupBy(F.unix_date("event_date")).count().dropna().collect()
    )
    coalesced_df = coalesce_per_day(
        staged_df,
        {day: math.ceil(count / rows_per_file) for day, count in daily_counts},
    )
    _overwrite_days(coalesced_df.sortWithinPartitions(*ROW_ORDER), path)
    (stage / READY_MARK).move_to(stage / DONE_MARK)


def _rebalance_by_day(rows: DataFrame, gathered: bool) -> DataFrame:
    # Rebalancing coalesces a small day into one file and splits a large one by the advisory partition size.
    return rows if gathered else rows.hint("rebalance", "event_date")


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    mid = len(dfs) // 2
    return _union_all(dfs[:mid]).union(_union_all(dfs[mid:])) if mid else dfs[0]


def _overwrite_days(rows: DataFrame, path: str) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_date").parquet(path, compression="snappy")
