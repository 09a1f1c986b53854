"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path resolved with the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def holds_files(self) -> bool:
        """Return whether this is a file, or a directory containing a file at any depth."""
        return (
            self.exists()
            and self._system.getContentSummary(self._path).getFileCount() > 0
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def children(self) -> list["SharedPath"]:
        return [self / name for name in self.names()]

    def partition_values(self, column: str) -> list[str]:
        """Return the partition values of entries named `column=value`, sorted lexicographically."""
        return [
            name.removeprefix(f"{column}=")
            for name in self.names()
            if name.startswith(f"{column}=")
        ]

    def glob(self, pattern: str) -> list["SharedPath"]:
        """Return the paths under this directory that match `pattern`, sorted by name."""
        escaped_path = re.sub(r"([][{}*?\\])", r"\\\1", str(self))
        statuses = (
            self._system.globStatus(
                SharedPath(self._spark, f"{escaped_path}/{pattern}")._path
            )
            or []
        )
        return [
            SharedPath(self._spark, status.getPath().toString()) for status in statuses
        ]

    def modified_at(self) -> datetime:
        """Return the last modification time as a naive UTC datetime."""
        status = self._system.getFileStatus(self._path)
        return datetime(1970, 1, 1) + timedelta(
            milliseconds=status.getModificationTime()
        )

    def read(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def make_folder(self) -> None:
        if not self._system.mkdirs(self._path):
            raise OSError(f"cannot create the folder {self}")

    def touch(self) -> None:
        self._system.create(self._path).close()

    def write(self, content: bytes) -> None:
        stream = self._system.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")


class OwnedFolder(SharedPath):
    """A uniquely named directory created by this process. Deletes are restricted to it and its contents."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_parts(self, paths: list[SharedPath]) -> None:
        """Recursively delete `paths`. Raise ValueError if any of them is outside this directory."""
        if outside_paths := [
            str(path) for path in paths if not str(path).startswith(f"{self}/")
        ]:
            raise ValueError(f"{outside_paths} do not lie in {self}")
        for path in paths:
            self._system.delete(path._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


@contextmanager
def whole_or_nothing(target: SharedPath) -> Iterator[SharedPath]:
    """Yield a hidden staging path and rename it to `target` on success, unless `target` already exists.

    Like Spark checkpoints, this requires a file system with atomic directory renames.
    """
    stage = OwnedFolder(target.parent, "_draft")
    try:
        yield stage / "rows"
        if not target.exists():
            (stage / "rows").move_to(target)
    finally:
        stage.remove()
