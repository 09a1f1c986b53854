"""Test helpers for measuring partition sizes and counting shuffles."""

from collections import Counter
from collections.abc import Callable
from pathlib import Path
from random import Random
from types import ModuleType

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_click

# Clicks spanning three days, with synthetic session tokens long and random enough to dominate the shuffle size.
LARGE_PAYLOAD_CLICKS = [
    make_click(n * 400, user=n % 3, user_session=Random(n).randbytes(2000).hex())
    for n in range(500)
]


def count_large_payload_shuffles(spark: SparkSession, job: Callable[[], object]) -> int:
    """Estimate how many times `job` shuffles `LARGE_PAYLOAD_CLICKS` from the size of the shuffle files it leaves."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    job()
    shuffle_bytes = sum(
        file.stat().st_size
        for file in list_shuffle_files() - files_before
        if file.exists()
    )
    return round(
        shuffle_bytes / sum(len(row["user_session"]) for row in LARGE_PAYLOAD_CLICKS)
    )


def count_rows_by_partition(df: DataFrame) -> Counter:
    return Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )


def record_calls(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, func_name: str
) -> list[tuple]:
    """Spy on a module's function and return a list that collects `(*args, result)` for each call."""
    original_func = getattr(module, func_name)
    calls = []

    def record_call(*args, **kwargs):
        calls.append((*args, original_func(*args, **kwargs)))
        return calls[-1][-1]

    monkeypatch.setattr(module, func_name, record_call)
    return calls
