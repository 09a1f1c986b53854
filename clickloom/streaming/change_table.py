"""A changelog-backed streaming table whose read cost does not grow with the number of batches."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.sources.filesystem import SharedPath
from clickloom.sources.scratch import create_small_dataframe
from clickloom.streaming.runtime import BatchTable

# Maximum number of folders read per partition. Beyond this, they are compacted into a snapshot.
FOLDERS_PER_PART = 8

MANIFEST = "_manifest.json"
CHANGES, SNAPSHOT = "changes", "snapshot"

# Maps each partition to the snapshot and change folders that make up its current state.
Manifest = dict[str, list[str]]


class ChangeTable(BatchTable):
    """A changelog of integer `columns`, partitioned by `part`, with `weight` 1 for inserts and -1 for retractions.

    Each batch commits a manifest listing the current folders of every partition. The next batch reads
    only that manifest and the folders of the partitions it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: Sequence[str]):
        columns_ddl = ", ".join(f"{name} bigint" for name in (*columns, "weight"))
        super().__init__(
            spark,
            folder,
            f"{columns_ddl}, kind string, part string",
            partitions=["kind", "part"],
        )
        self._columns = list(columns)

    def manifest_before(self, batch_id: int) -> Manifest:
        return (
            json.loads((self._folder / f"batch={batch_id - 1}/{MANIFEST}").read())
            if batch_id
            else {}
        )

    def changes_in(self, manifest: Manifest, partitions: Collection[str]) -> DataFrame:
        """Read the snapshot and change rows that `manifest` lists for `partitions`."""
        root = str(self._folder)
        paths = [
            f"{root}/{folder}"
            for partition in partitions
            for folder in manifest.get(partition, [])
        ]
        reader = self._spark.read.schema(self._schema).option("basePath", root)
        df = (
            reader.parquet(*paths)
            if paths
            else create_small_dataframe(self._spark, [], self._schema)
        )
        return df.drop("kind", "batch")

    def net(self, changes: DataFrame) -> DataFrame:
        """Sum the weights of each distinct row, dropping rows whose inserts and retractions cancel out."""
        return (
            changes.groupBy(*self._columns, "part")
            .agg(F.sum("weight").alias("weight"))
            .filter("weight <> 0")
        )

    def current(self) -> DataFrame:
        """Return the current state of the table."""
        manifest = self.manifest_before(
            max(map(int, self._folder.partition_values("batch")), default=-1) + 1
        )
        return self.net(self.changes_in(manifest, manifest))

    def feed(self) -> DataFrame:
        """Return the full change feed, with each change's batch ID in `batch`."""
        return self.read().filter(F.col("kind") == CHANGES)

    def add_changes(
        self,
        changes: DataFrame,
        batch_id: int,
        manifest: Manifest,
        affected_partitions: Collection[str],
    ) -> None:
        """Write a batch's `changes` to a subset of `affected_partitions`, compacting any with too many folders."""
        to_compact = [
            partition
            for partition in affected_partitions
            if len(manifest.get(partition, [])) >= FOLDERS_PER_PART
        ]
        output_df = changes.withColumn("kind", F.lit(CHANGES))
        if to_compact:
            output_df = output_df.unionByName(
                self.net(self.changes_in(manifest, to_compact)).withColumn(
                    "kind", F.lit(SNAPSHOT)
                )
            )

        def write_manifest(staging_dir: SharedPath) -> None:
            new_manifest = {
                partition: list(folders)
                for partition, folders in manifest.items()
                if partition not in to_compact
            }
            for kind in (SNAPSHOT, CHANGES):
                for partition in (staging_dir / f"kind={kind}").partition_values(
                    "part"
                ):
                    new_manifest.setdefault(partition, []).append(
                        f"batch={batch_id}/kind={kind}/part={partition}"
                    )
            (staging_dir / MANIFEST).write(json.dumps(new_manifest).encode())

        self.add(output_df.hint("rebalance", "kind", "part"), batch_id, write_manifest)
