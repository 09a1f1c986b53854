"""Run Python functions on record batches in Spark tasks, with bounded memory."""

import io
import math
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import clickloom
from clickloom.operators.skew import shuffle_partitions
from clickloom.sources.filesystem import SharedPath
from clickloom.sources.scratch import create_work_folder

# Target bytes of text per batch. A single text larger than this is still processed whole.
BATCH_BYTES = 6 << 20

# A batch of output rows in columnar form. Each column can be anything convertible to an Arrow array.
Columns = Sequence[Iterable]

_SHIPPED: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not need to be installed on them."""
    context = spark.sparkContext
    package_dir = Path(clickloom.__file__).parent
    if context in _SHIPPED or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = (
        SharedPath(spark, create_work_folder(spark, "library"))
        / f"clickloom-{uuid.uuid4().hex}.zip"
    )
    zip_path.write(zip_buffer.getvalue())
    context.addPyFile(str(zip_path))
    _SHIPPED.add(context)


def compute_task_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return the number of tasks needed for `amount` at `per_task` each, or the shuffle partition count if larger."""
    return max(shuffle_partitions(spark), math.ceil(amount / per_task))


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `work` to each partition's record batches. It must yield columnar batches matching `schema`."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `work` to batches of about `batch_bytes` of `text`. Invalid UTF-8 is replaced with U+FFFD."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
            split_offsets = np.linspace(
                0, end_offsets[-1], math.ceil(end_offsets[-1] / batch_bytes) + 1
            )
            for start, end in pairwise(
                np.unique(np.searchsorted(end_offsets, split_offsets, "right"))
            ):
                yield work(batch.slice(start, end - start))

    return map_partitions(
        rows.withColumn("text", F.make_valid_utf8("text")), process_partition, schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table], Columns],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Group `rows` by the numeric columns `keys` and apply `work` to each group. Groups must be of bounded size.

    The partition count is fixed at `num_partitions` because a group costs far more than its packed size suggests.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        group_batches, current_key = [], None
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            group_boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *group_boundaries, len(batch)]):
                if group_batches and key_values[start].tolist() != current_key:
                    yield work(pa.Table.from_batches(group_batches))
                    group_batches = []
                group_batches.append(batch.slice(start, end - start))
                current_key = key_values[start].tolist()
        if group_batches:
            yield work(pa.Table.from_batches(group_batches))

    return map_partitions(
        rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys),
        process_partition,
        schema,
    )
