"""Backfill streaming jobs by replaying a stored table in batches.

After each batch is delivered, the jobs resume from their checkpoints and process all available data.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.sources.filesystem import SharedPath
from clickloom.sources.scratch import create_work_folder
from clickloom.streaming.runtime import StreamConfig

# Called with a streaming DataFrame and the keyword argument `pace`.
StartJob = Callable[..., StreamingQuery]


def replay(table: DataFrame, batch_key: Column, *start_jobs: StartJob) -> None:
    """Replay `table` through the jobs, one batch per value of the integer `batch_key`, in ascending order.

    Rows are first copied to an input directory, so pass only the columns that the jobs read.
    """
    spark = table.sparkSession
    work_dir = SharedPath(spark, create_work_folder(spark, "replay"))
    staging_dir = work_dir / "waiting"
    input_dir = work_dir / "inbox"
    table.withColumn("arrival", batch_key).write.partitionBy("arrival").parquet(
        str(staging_dir)
    )
    batch_dirs = [
        path for path in staging_dir.children() if path.name.startswith("arrival=")
    ]
    batch_dirs.sort(key=lambda path: int(path.name.removeprefix("arrival=")))
    input_dir.make_folder()
    stream = (
        spark.readStream.schema(table.schema)
        .option("recursiveFileLookup", "true")
        .parquet(str(input_dir))
    )
    # Every restart reopens all state stores, so limit them to one per core.
    stream_config = StreamConfig(state_partitions=spark.sparkContext.defaultParallelism)
    deliver(
        batch_dirs,
        input_dir,
        *(partial(start_job, stream, pace=stream_config) for start_job in start_jobs),
    )


def replay_unordered(
    table: DataFrame, start_job: StartJob, num_batches: int = 3
) -> None:
    """Replay a table with no recorded arrival order by hash-partitioning its rows into batches."""
    replay(table, F.pmod(F.xxhash64(*table.columns), num_batches), start_job)


def deliver(
    batch_dirs: list[SharedPath],
    input_dir: SharedPath,
    *start_jobs: Callable[[], StreamingQuery],
) -> None:
    """Move `batch_dirs` into `input_dir` one at a time, running the jobs after each. Jobs run at least once."""
    for index, batch_dir in enumerate(batch_dirs):
        batch_dir.move_to(input_dir / f"delivery-{index}")
        _process_available_data(start_jobs)
    if not batch_dirs:
        _process_available_data(start_jobs)


def _process_available_data(
    start_jobs: tuple[Callable[[], StreamingQuery], ...],
) -> None:
    with ExitStack() as stack:
        queries = []
        for start_job in start_jobs:
            queries.append(start_job())
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
