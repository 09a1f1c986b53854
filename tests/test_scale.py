"""Scalability tests for large and skewed inputs: query plan structure and row distribution across partitions."""

import re
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators import (
    commerce,
    engagement,
    pauses,
    skew,
    visits,
    walks,
    weekly,
)
from clickloom.operators.events import (
    stored_events,
    timestamped_events,
    filter_date_range,
)
from clickloom.operators.sessions import attach_sessions, sessionize
from clickloom.parameters import DayRange
from clickloom.queries import audience
from clickloom.queries.dataset import read_events, read_table
from clickloom.sources.day_folder import read_days
from clickloom.sources.exports import read_parquet_events
from clickloom.sources.scratch import CHECKPOINT_SETTING, ScratchSpace, materialize
from tests.rows import make_click, session_id, values, write_parquet

NUM_DUPLICATES = 8 * skew.ROWS_PER_BLOCK


@pytest.fixture
def cluster(spark):
    """Return a session that plans as if tables were large, with auto-broadcast joins and AQE coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def get_max_partition_rows(df: DataFrame) -> int:
    return max(
        values(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count(),
            "count",
        )
    )


def create_duplicate_events(session, users: int = 1) -> DataFrame:
    return session.range(NUM_DUPLICATES, numPartitions=8).selectExpr(
        f"id % {users} AS user_id", "0L AS event_second"
    )


@pytest.mark.parametrize(
    ("operator", "columns", "shuffles"),
    [
        (weekly.weekly_users, "event_time user_id", 2),
        (weekly.weekly_activity, "event_time user_id", 3),
        (
            weekly.weekly_activity_by_segment,
            "event_time event_type category_code user_id",
            3,
        ),
        (visits.profile_users, "event_time event_type price user_id", 2),
        (engagement.streaks, "event_time user_id", 2),
        (commerce.funnel, "event_time event_type user_id", 3),
        (pauses.gap_sweep, "event_time user_id", 3),
        (pauses.find_pauses, "event_time user_id", 2),
    ],
)
def test_report_scans_once_and_prunes_columns(
    cluster, small_data, capsys, operator, columns, shuffles
):
    plan = get_query_plan(operator(read_events(cluster, small_data)), capsys)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert plan.count("- Exchange hashpartitioning") == shuffles


def test_hot_key_detection_adds_no_extra_scan(cluster, small_data, tmp_path, capsys):
    for events_df in (
        read_events(cluster, small_data),
        timestamped_events(read_table(cluster, small_data, "events"), "ts"),
        stored_events(read_days(cluster, str(tmp_path))),
    ):
        plan = get_query_plan(attach_sessions(events_df), capsys)
        assert plan.count("FileScan") == 2 and plan.count("ReusedExchange") == 1


def test_date_filter_is_applied_before_shuffle(cluster, small_data, capsys):
    filtered_df = filter_date_range(
        sessionize(read_table(cluster, small_data, "shop_events")),
        DayRange("2019-11-11", "2019-11-24"),
    )
    plan = get_query_plan(filtered_df, capsys)
    assert plan.index("Exchange hashpartitioning") < plan.index("2019-11-11")


def test_date_filter_is_pushed_down_except_in_strict_mode(cluster, small_data, capsys):
    cluster.conf.set("spark.sql.maxMetadataStringLength", 1000)
    raw_df = read_table(cluster, small_data, "shop_events")
    days = DayRange("2019-11-11", "2019-11-24")

    def get_pushdown_flags(df: DataFrame) -> list[bool]:
        scans = re.findall(r"PushedFilters: \[(.*?)\]", get_query_plan(df, capsys))
        return [
            "GreaterThanOrEqual(event_time" in scan and "LessThan(event_time" in scan
            for scan in scans
        ]

    assert get_pushdown_flags(sessionize(raw_df, days=days)) == [True, False]
    assert get_pushdown_flags(sessionize(raw_df, strict=True, days=days)) == [
        False,
        False,
    ]
    for query in (
        audience.wau_by_user,
        audience.rolling_active_users,
        audience.hourly_traffic_alerts,
    ):
        assert get_pushdown_flags(query(cluster, small_data)) == [True]


def test_weekly_report_plan_has_no_expand(cluster, tmp_path, capsys):
    assert "Expand" not in get_query_plan(
        weekly.weekly_activity_from_table(read_days(cluster, str(tmp_path))), capsys
    )


def test_attach_sessions_spreads_duplicates_across_partitions(cluster):
    result_df = attach_sessions(create_duplicate_events(cluster))
    assert values(result_df.groupBy("session_start").count()) == [(0, NUM_DUPLICATES)]
    assert get_max_partition_rows(result_df) <= NUM_DUPLICATES / 4


def test_duplicates_from_one_small_file_are_spread_across_partitions(cluster, tmp_path):
    result_df = sessionize(
        read_parquet_events(
            cluster,
            write_parquet(
                tmp_path / "copies.parquet", [make_click(0)] * NUM_DUPLICATES
            ),
        )
    )
    assert values(result_df.groupBy("session_id").count()) == [
        (session_id(0), NUM_DUPLICATES)
    ]
    assert get_max_partition_rows(result_df) <= NUM_DUPLICATES / 4


def test_hot_keys_beyond_broadcast_limit_lose_no_rows(cluster, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    result_df = attach_sessions(create_duplicate_events(cluster, users=2))
    assert values(result_df.groupBy("user_id", "session_start").count()) == [
        (0, 0, NUM_DUPLICATES / 2),
        (1, 0, NUM_DUPLICATES / 2),
    ]


def test_single_long_session_is_spread_across_partitions(cluster):
    result_df = attach_sessions(
        cluster.range(NUM_DUPLICATES).selectExpr("0L AS user_id", "id AS event_second")
    )
    assert values(result_df.groupBy("session_start").count()) == [(0, NUM_DUPLICATES)]
    assert get_max_partition_rows(result_df) <= NUM_DUPLICATES / 16


def test_annotate_event_gaps_spreads_duplicates_across_partitions(cluster):
    result_df = pauses.annotate_event_gaps(create_duplicate_events(cluster))
    assert values(result_df.groupBy("gap_seconds").count()) == [
        (0, NUM_DUPLICATES - 1),
        (None, 1),
    ]
    assert get_max_partition_rows(result_df) <= NUM_DUPLICATES / 4


def test_running_aggregates_continue_across_chunks(spark):
    df = spark.range(200).selectExpr(
        "id", "id % 2 AS key", "nullif((id * 37 + 50) % 101, 13) AS value"
    )
    args = (F.col("value"), ["key"], F.floor(F.col("id") / 7), ["id"])
    result_df = skew.running_min(
        skew.running_total(df, "total", *args), "least", *args
    ).filter("key = 1")

    _, inputs, totals, minimums = zip(
        *values(result_df, "id", "value", "total", "least")
    )

    assert list(totals) == list(accumulate(value or 0 for value in inputs))
    assert list(minimums) == list(
        accumulate((101 if value is None else value for value in inputs), min)
    )


def test_rows_are_repeated_across_blocks(spark):
    result_df = skew.repeat_rows(spark.range(-1, 8), F.col("id"), "copy", block_rows=3)
    assert values(result_df) == [
        (count, copy) for count in range(8) for copy in range(1, count + 1)
    ]


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_scratch_tables_are_deleted_on_replacement_or_job_end(spark):
    def count_scratch_dirs(label: str) -> int:
        return len(
            list(Path(spark.conf.get(CHECKPOINT_SETTING)).glob(f"clickloom-{label}-*"))
        )

    with ScratchSpace(spark, "steps-of-a-test") as scratch:
        retained_df = scratch.keep(
            scratch.store(spark.range(2), replacing=scratch.store(spark.range(1)))
        )
        scratch.store(spark.range(3))
        assert count_scratch_dirs("steps-of-a-test") == 2
    assert (count_scratch_dirs("steps-of-a-test"), retained_df.count()) == (1, 2)

    initial_dir_count = count_scratch_dirs("walk")
    node_df = spark.sql("SELECT 1 AS node, 1D AS value")
    assert values(
        walks.propagate(
            spark.sql("SELECT 1 AS source, 1 AS target, 1D AS weight"),
            node_df,
            node_df,
            3,
        )
    ) == [(1, 4)]
    assert count_scratch_dirs("walk") == initial_dir_count + 1
