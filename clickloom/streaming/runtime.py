"""Shared streaming utilities for starting queries, detecting new keys and writing micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.sources.filesystem import SharedPath, whole_or_nothing

# A `foreachBatch` callback, called with the batch DataFrame and batch ID.
AddBatch = Callable[[DataFrame, int], None]

CHECKPOINT_FOLDER = "_checkpoint"

# Events can be arbitrarily late, so state is never evicted. RocksDB keeps it off-heap and checkpoints only changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and state settings for a streaming job.

    every: the trigger interval, such as "1 minute". If None, the job processes all available data and stops.
    state_partitions: fixed when the job first starts; defaults to the session's shuffle partition count.
    """

    every: str | None = None
    state_partitions: int | None = None


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, pace: StreamConfig
) -> StreamingQuery:
    """Start `writer` with its checkpoint in `folder`, then restore the session's original configuration."""
    settings = dict(STATE_SETTINGS)
    if pace.state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(pace.state_partitions)
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    trigger = (
        {"availableNow": True} if pace.every is None else {"processingTime": pace.every}
    )
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return (
            writer.option("checkpointLocation", f"{folder}/{CHECKPOINT_FOLDER}")
            .trigger(**trigger)
            .start()
        )
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def batch_timestamp() -> Column:
    """Return the current batch's timestamp as `stamp`. Spark logs it, so a replayed batch sees the same value."""
    return F.current_timestamp().alias("stamp")


def first_seen_in_batch(condition: Column | None = None) -> Column:
    """Aggregate `batch_timestamp` to check if all of a key's rows (or those matching `condition`) are from this batch.

    This replaces `dropDuplicates` with an aggregation, which combines duplicates before the shuffle.
    Timestamps are only compared for equality, so it is safe for the clock to move backwards after a restart.
    """
    timestamp = (
        F.col("stamp") if condition is None else F.when(condition, F.col("stamp"))
    )
    return (F.min(timestamp) == F.current_timestamp()) & (
        F.max(timestamp) == F.current_timestamp()
    )


class BatchTable:
    """A Parquet table to which each batch atomically adds one `batch=N` partition."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema_ddl: str,
        partitions: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._schema = f"{schema_ddl}, batch bigint"
        self._partitions = list(partitions)

    def read(self) -> DataFrame:
        """Read all stored rows, with each row's batch ID in `batch`."""
        return self._spark.read.schema(self._schema).parquet(str(self._folder))

    def add(
        self,
        batch_df: DataFrame,
        batch_id: int,
        before_commit: Callable[[SharedPath], None] | None = None,
    ) -> None:
        """Write a batch idempotently. `before_commit` may add files to the staging directory.

        `batch_df` is evaluated even if the batch was committed before a restart, since that updates the stream's state.
        """
        with whole_or_nothing(self._folder / f"batch={batch_id}") as staging_dir:
            batch_df.write.parquet(
                str(staging_dir), partitionBy=self._partitions or None
            )
            if before_commit:
                before_commit(staging_dir)

    def fill(
        self, stream: DataFrame, pace: StreamConfig, add_batch: AddBatch | None = None
    ) -> StreamingQuery:
        """Start an update-mode query that passes each batch to `add`, or to an `add_batch` callback that calls it."""
        self._folder.make_folder()
        writer = stream.writeStream.outputMode("update").foreachBatch(
            add_batch or self.add
        )
        return start(self._spark, writer, str(self._folder), pace)
