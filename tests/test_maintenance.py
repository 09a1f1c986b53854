import pytest
from pyspark.sql import functions as F

from clickloom.operators.sessions import sessionize
from clickloom.plans.load import store_sessions
from clickloom.plans.maintenance import (
    compact,
    daily_file_stats,
    resessionize,
    restore_catalog,
)
from clickloom.sources import day_folder
from clickloom.sources.day_folder import finish_rewrites, read_days, rewrite_days
from tests.rows import (
    DAY,
    KST_MIDNIGHT,
    make_click,
    list_files_by_day,
    create_df,
    october,
    values,
)
from tests.traffic import LARGE_PAYLOAD_CLICKS, count_large_payload_shuffles

CLICKS = [
    make_click(0),
    make_click(0),
    make_click(1799),
    make_click(3599),
    make_click(KST_MIDNIGHT - 600, user=-2),
    make_click(KST_MIDNIGHT, user=-2),
]


@pytest.fixture
def table_path(spark, tmp_path):
    store_sessions(create_df(spark, CLICKS), str(tmp_path / "table"))
    return str(tmp_path / "table")


def test_restores_dropped_table_without_modifying_files(
    spark, table_path, catalog_table
):
    files_before = list_files_by_day(table_path)
    expected_rows = values(restore_catalog(spark, catalog_table, table_path))
    catalog_table.drop(spark)
    assert not catalog_table.exists(spark)

    for _ in range(2):
        assert (
            values(restore_catalog(spark, catalog_table, table_path)) == expected_rows
        )
    assert len(expected_rows) == len(CLICKS)
    assert list_files_by_day(table_path) == files_before


def test_timestamp_ltz_table_reads_same_as_timestamp_ntz(spark, tmp_path):
    utc_spark = spark.newSession()
    utc_spark.conf.set("spark.sql.session.timeZone", "UTC")
    sessionized_df = sessionize(create_df(utc_spark, CLICKS))
    ltz_columns = {
        name: F.col(name).cast("timestamp_ltz")
        for name, dtype in sessionized_df.dtypes
        if dtype == "timestamp_ntz"
    }
    sessionized_df.withColumns(ltz_columns).write.partitionBy("event_date").parquet(
        str(tmp_path / "zoned")
    )
    assert values(read_days(spark, str(tmp_path / "zoned"))) == values(sessionized_df)


def test_resessionize_matches_fresh_load_with_new_gap(spark, table_path, tmp_path):
    resessionize(spark, table_path, gap_minutes=30)
    assert values(read_days(spark, table_path)) == values(
        sessionize(create_df(spark, CLICKS), gap_minutes=30)
    )
    assert list((tmp_path / "table" / day_folder.REWRITES_FOLDER).iterdir()) == []


def test_rewrite_failure_during_staging_leaves_table_unchanged(spark, table_path):
    files_before = list_files_by_day(table_path)
    failing_df = read_days(spark, table_path).withColumn(
        "brand", F.raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        rewrite_days(failing_df, table_path)
    finish_rewrites(spark, table_path)
    assert list_files_by_day(table_path) == files_before


def test_rewrite_interrupted_during_partition_overwrite_is_recovered_once(
    spark, table_path, monkeypatch
):
    original_overwrite = day_folder._overwrite_days

    def overwrite_partially_and_fail(df, path):
        original_overwrite(df.dropDuplicates(["event_date"]), path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(day_folder, "_overwrite_days", overwrite_partially_and_fail)
        resessionize(spark, table_path, gap_minutes=30)
    assert read_days(spark, table_path).count() < len(CLICKS)

    finish_rewrites(spark, table_path)
    assert values(read_days(spark, table_path)) == values(
        sessionize(create_df(spark, CLICKS), gap_minutes=30)
    )

    store_sessions(create_df(spark, [make_click(0, user=5)]), table_path)
    finish_rewrites(spark, table_path)
    assert values(read_days(spark, table_path), "user_id") == [-2, 5]


def test_compaction_sizes_files_per_partition_and_preserves_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    # The first partition holds only duplicate rows, which must still be distributed across its files.
    sessionized_df = sessionize(
        create_df(
            spark,
            [make_click(0)] * 250
            + [make_click(DAY + second) for second in range(20)]
            + [make_click(2 * DAY)],
        )
    )
    sessionized_df.repartition(6).write.partitionBy("event_date").parquet(path)
    files_before = list_files_by_day(path)

    stats_before_df = compact(spark, path, rows_per_file=100)

    assert values(stats_before_df) == [
        (october(1), 6, 250),
        (october(2), 6, 20),
        (october(3), 1, 1),
    ]
    assert values(daily_file_stats(spark, path)) == [
        (october(1), 3, 250),
        (october(2), 1, 20),
        (october(3), 1, 1),
    ]
    assert list_files_by_day(path)["2019-10-03"] == files_before["2019-10-03"]
    assert values(read_days(spark, path)) == values(sessionized_df)


def test_compaction_is_noop_on_compacted_table(spark, table_path):
    files_before = list_files_by_day(table_path)
    compact(spark, table_path)
    assert list_files_by_day(table_path) == files_before


def test_compaction_does_not_shuffle_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    sessionized_df = sessionize(create_df(spark, LARGE_PAYLOAD_CLICKS))
    sessionized_df.repartition(4).write.partitionBy("event_date").parquet(path)
    assert count_large_payload_shuffles(spark, lambda: compact(spark, path)) == 0
    assert values(daily_file_stats(spark, path), "files") == [1, 1, 1]
    assert values(read_days(spark, path)) == values(sessionized_df)
