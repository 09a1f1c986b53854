"""Intermediate results, kept in the shared folder `spark.checkpoint.dir` so that they outlive any executor."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.session import is_local
from clickloom.sources.filesystem import OwnedFolder, SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        temp_root = OwnedFolder(
            SharedPath(spark, f"file:{tempfile.gettempdir()}"), "clickloom"
        )
        temp_root.remove_at_exit()
        root = str(temp_root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def _create_owned_folder(spark: SparkSession, label: str) -> OwnedFolder:
    return OwnedFolder(SharedPath(spark, get_scratch_root(spark)), f"clickloom-{label}")


def _write_and_read_back(
    spark: SparkSession, rows: DataFrame, folder: str, **write_options: str
) -> DataFrame:
    rows.write.options(**write_options).parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def create_app_temp_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """Create an empty directory under the scratch root. It is deleted when the application exits."""
    folder = _create_owned_folder(spark, label)
    folder.remove_at_exit()
    return folder


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a directory with `create_app_temp_folder` and return its path."""
    return str(create_app_temp_folder(spark, label))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint, truncating the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as Parquet. This truncates the lineage and gives later joins accurate size statistics."""
    return _write_and_read_back(
        rows.sparkSession, rows, create_work_folder(rows.sparkSession, label)
    )


@contextmanager
def materialized_batch(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a micro-batch in the `spark` session for the duration of a `with` block.

    Otherwise, each reuse of the batch would update the streaming state again. Caching does not prevent
    this, because Spark misses the cache on a self-join of a stateful batch.
    """
    folder = _create_owned_folder(spark, "batch")
    try:
        yield _write_and_read_back(spark, rows, str(folder))
    finally:
        folder.remove()


def materialize_and_measure(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return small aggregate metrics observed in the same pass."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        label,
    )
    return table, observation.get


class ScratchSpace:
    """Manage a job's intermediate tables. Each is deleted by `free` or on context exit, unless passed to `keep`.

    A materialized table no longer depends on upstream shuffles, so their files are cleaned up immediately.
    """

    def __init__(self, spark: SparkSession, label: str, **write_options: str):
        self._spark = spark
        self._label = label
        self._write_options = write_options
        self._folders: dict[DataFrame, OwnedFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.free(*self._folders)

    def store(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize `rows` to truncate the lineage, then free the `replacing` table if one is given."""
        folder = create_app_temp_folder(self._spark, self._label)
        previous_setting = self._spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        self._spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            table = _write_and_read_back(
                self._spark, rows, str(folder), **self._write_options
            )
        finally:
            self._spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
        self._folders[table] = folder
        if replacing is not None:
            self.free(replacing)
        return table

    def store_and_measure(
        self, rows: DataFrame, replacing: DataFrame | None = None, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like `store`, but also return small aggregate metrics observed in the same pass."""
        observation = Observation()
        table = self.store(
            rows.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            ),
            replacing,
        )
        return table, observation.get

    def store_and_count(self, rows: DataFrame) -> tuple[DataFrame, int]:
        table, metrics = self.store_and_measure(rows, rows=F.count("*"))
        return table, metrics["rows"]

    def free(self, *tables: DataFrame) -> None:
        """Delete intermediate tables that will not be read again."""
        for table in tables:
            self._folders.pop(table).remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain `table` until the application exits."""
        del self._folders[table]
        return table


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. It uses Arrow, so reading it starts no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)
