"""Streaming ingestion jobs that write valid events to daily partitions and deduplicate incoming rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickloom.operators.copies import find_new_rows
from clickloom.operators.events import published_columns, usable_events
from clickloom.schemas import SOURCE_COLUMNS, SOURCE_SCHEMA, TABLE_SCHEMA
from clickloom.sources.filesystem import SharedPath, whole_or_nothing
from clickloom.sources.scratch import materialized_batch
from clickloom.streaming.runtime import (
    BatchTable,
    StreamConfig,
    first_seen_in_batch,
    batch_timestamp,
    start,
)

EVENT_FOLDER_SCHEMA = StructType(
    [field for field in TABLE_SCHEMA if not field.name.startswith("session_")]
)

KNOWN_FOLDER = "_known"


def start_event_folder(
    raw: DataFrame, folder: str, pace: StreamConfig = StreamConfig()
) -> StreamingQuery:
    """Append every valid event, regardless of age, to Snappy Parquet partitioned by event date in Seoul time."""
    events = usable_events(raw).select(*published_columns(), "event_date")
    writer = (
        events.writeStream.format("parquet")
        .options(path=folder, compression="snappy")
        .partitionBy("event_date")
    )
    return start(raw.sparkSession, writer, folder, pace)


def read_event_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read events from committed batches. Spark's file sink metadata log excludes uncommitted files."""
    return spark.read.schema(EVENT_FOLDER_SCHEMA).parquet(folder)


def _new_rows_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, folder, SOURCE_SCHEMA.toDDL())


def _raw_event_day() -> Column:
    """Parse the date prefix of `event_time` as an epoch day, or 0. Duplicates share this value even if invalid."""
    return F.nvl(
        F.unix_date(F.substring("event_time", 1, len("yyyy-MM-dd")).try_cast("date")),
        F.lit(0),
    ).alias("day")


def _partition_known_by_day(known: DataFrame, folder: str) -> DataFrame:
    """Return a snapshot of `known` partitioned by `_raw_event_day`, writing it when the job first starts."""
    spark = known.sparkSession
    known_with_day = known.select(*SOURCE_COLUMNS, _raw_event_day())
    target = SharedPath(spark, folder) / KNOWN_FOLDER / "rows"
    if not target.exists():
        with whole_or_nothing(target) as staging_dir:
            known_with_day.hint("rebalance", "day").write.parquet(
                str(staging_dir), partitionBy="day"
            )
    return spark.read.schema(known_with_day.schema).parquet(str(target))


def start_new_rows(
    raw: DataFrame, known: DataFrame, folder: str, pace: StreamConfig = StreamConfig()
) -> StreamingQuery:
    """Append the first occurrence of each source row, excluding rows already in the static table `known`.

    `known` is snapshotted once for the lifetime of the job. Each batch reads only the matching day partitions.
    """
    known = _partition_known_by_day(known, folder)
    first_arrivals = (
        raw.select(*SOURCE_COLUMNS, batch_timestamp())
        .groupBy(*SOURCE_COLUMNS)
        .agg(first_seen_in_batch().alias("first_arrival"))
        .filter("first_arrival")
    )
    table = _new_rows_table(raw.sparkSession, folder)

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        with materialized_batch(raw.sparkSession, batch_df) as incoming_df:
            row_count, days = incoming_df.agg(
                F.count("*"), F.collect_set(_raw_event_day())
            ).first()
            table.add(
                find_new_rows(
                    incoming_df,
                    known.filter(F.col("day").isin(days)),
                    SOURCE_COLUMNS,
                    row_count,
                ),
                batch_id,
            )

    return table.fill(first_arrivals, pace, append_new_rows)


def read_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated rows committed so far."""
    return _new_rows_table(spark, folder).read().drop("batch")
