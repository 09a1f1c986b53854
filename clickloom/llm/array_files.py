"""Arrow files of named arrays on shared storage, which tasks write once and then memory-map."""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write an Arrow file to a unique temporary path and then rename it, so that task retries are safe."""
    filesystem, path = _resolve_filesystem(uri)
    table = pa.table(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(temp_path, path)


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """Read the arrays in a file. They are memory-mapped on a mounted file system, and downloaded otherwise."""
    filesystem, path = _resolve_filesystem(uri)
    table = pa.ipc.open_file(filesystem.open_input_file(path)).read_all()
    return {name: table[name].chunk(0).values.to_numpy() for name in table.column_names}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), "/" + uri.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
