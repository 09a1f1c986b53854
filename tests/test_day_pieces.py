"""Rows are sessionized in the tasks that write their date partitions, with no further shuffle."""

import pytest
from pyspark.sql import functions as F

from clickloom.operators import sessions, skew
from clickloom.operators.sessions import sessionize
from clickloom.plans.load import store_sessions
from clickloom.queries.dataset import read_export
from clickloom.sources.day_folder import coalesce_per_day, read_days, rewrite_days
from clickloom.sources.exports import read_parquet_events
from tests.rows import make_click, list_files_by_day, create_df, values, write_parquet
from tests.traffic import (
    LARGE_PAYLOAD_CLICKS,
    count_rows_by_partition,
    count_large_payload_shuffles,
)


def test_load_shuffles_at_most_once_and_in_place_rewrite_does_not_shuffle(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    path = str(tmp_path)
    raw_df = create_df(session, LARGE_PAYLOAD_CLICKS)
    assert (
        count_large_payload_shuffles(spark, lambda: store_sessions(raw_df, path)) <= 1
    )
    assert (
        count_large_payload_shuffles(
            spark, lambda: rewrite_days(read_days(spark, path), path, gathered=True)
        )
        == 0
    )
    assert values(read_days(spark, path)) == values(sessionize(raw_df))
    assert [len(files) for files in list_files_by_day(path).values()] == [1, 1, 1]

    table_df = read_days(spark, path)
    days = values(
        table_df.select(F.unix_date("event_date").alias("day")).distinct(), "day"
    )
    assert (
        len(count_rows_by_partition(coalesce_per_day(table_df, dict.fromkeys(days, 1))))
        == 3
    )


@pytest.mark.parametrize("gap_minutes", [5, 7, 3 * 24 * 60])
def test_splitting_days_across_partitions_preserves_sessions(
    spark, awkward_data, monkeypatch, gap_minutes
):
    monkeypatch.setattr(sessions, "ROWS_PER_PIECE", 5)
    monkeypatch.setattr(skew, "ROWS_PER_BLOCK", 2)
    raw_df = read_export(spark, awkward_data)
    by_day_rows, joined_rows = (
        sessionize(raw_df, gap_minutes, by_day=by_day).collect()
        for by_day in (True, False)
    )
    assert joined_rows and sorted(map(repr, by_day_rows)) == sorted(
        map(repr, joined_rows)
    )


def test_day_of_identical_rows_is_split_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sessions, "ROWS_PER_PIECE", 100)
    monkeypatch.setattr(skew, "ROWS_PER_BLOCK", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    raw_df = read_parquet_events(
        session, write_parquet(tmp_path / "copies.parquet", [make_click(0)] * 2000)
    )
    partition_sizes = count_rows_by_partition(
        sessionize(raw_df, by_day=True).filter("session_id IS NOT NULL")
    )
    assert partition_sizes.total() == 2000 and max(partition_sizes.values()) <= 500
