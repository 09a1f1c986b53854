"""Test that jobs modifying a table in place keep its run ledger and catalog entry consistent."""

from dataclasses import replace
from pathlib import Path

import pytest

from clickloom.operators.coverage import backfill_ranges, lineage
from clickloom.operators.sessions import sessionize
from clickloom.parameters import DayRange
from clickloom.plans import retention
from clickloom.plans.backfill import BackfillResult, run_backfill
from clickloom.plans.deliveries import merge_delivery
from clickloom.plans.load import Load, run_load, store_sessions, warehouse_name
from clickloom.plans.maintenance import compact, resessionize
from clickloom.plans.upkeep import SessionGapConflictError
from clickloom.sources import day_folder
from clickloom.sources.filesystem import SharedPath
from clickloom.sources.ledger import RunLedger
from clickloom.sources.scratch import create_app_temp_folder
from tests.rows import (
    DAY,
    KST_MIDNIGHT,
    make_click,
    list_files_by_day,
    create_df,
    october,
    session_id,
    values,
    write_csv,
)
from tests.traffic import LARGE_PAYLOAD_CLICKS, count_large_payload_shuffles

# October 1 to 3 fall in one week and October 8 in the next. User 2 has one session spanning the first midnight (KST).
CLICKS = [
    make_click(0),
    make_click(600),
    make_click(KST_MIDNIGHT - 1, user=2),
    make_click(KST_MIDNIGHT, user=2),
    make_click(2 * DAY),
    make_click(7 * DAY, user=3),
]


@pytest.fixture
def load(spark, tmp_path, catalog_table):
    table_path = str(tmp_path / "table")
    export_path = write_csv(tmp_path / "export.csv", CLICKS)
    load = Load(
        [export_path],
        table_path,
        table_path,
        DayRange(october(1), october(8)),
        catalog_table,
    )
    run_load(spark, load)
    return load


@pytest.fixture
def ledger(spark, load):
    return RunLedger(spark, load.ledger_path)


def stop(*_):
    raise InterruptedError


def test_catalog_table_and_session_gap_stay_consistent_after_each_job(
    spark, load, ledger
):
    assert session_id(600) in values(load.table.read(spark), "session_id")
    resessionize(spark, load.table_path, gap_minutes=30)
    assert values(load.table.read(spark)) == values(
        sessionize(create_df(spark, CLICKS), 30)
    )

    late_rows = [make_click(1200), make_click(20 * DAY)]
    files_before = list_files_by_day(load.table_path)
    with pytest.raises(SessionGapConflictError, match="gap is 30 minutes, not 5"):
        merge_delivery(create_df(spark, late_rows), load.table_path, gap_minutes=5)
    assert list_files_by_day(load.table_path) == files_before

    merge_delivery(create_df(spark, late_rows), load.table_path)
    assert values(load.table.read(spark)) == values(
        sessionize(create_df(spark, CLICKS + late_rows), 30)
    )
    compact(spark, load.table_path)

    assert values(ledger.states().filter("state = 'success'"), "job") == [
        "compact",
        "load",
        "merge",
        "resessionize",
    ]
    expected = [(october(day), 1, 30) for day in range(1, 9)] + [(october(21), 0, 30)]
    assert (
        values(lineage(ledger.rows()), "event_date", "loads", "session_gap_minutes")
        == expected
    )


def test_failed_resessionize_blocks_merges_and_is_not_backfilled(
    spark, load, ledger, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(day_folder, "_overwrite_days", stop)
        resessionize(spark, load.table_path, gap_minutes=30)
    assert run_backfill(spark, load.table_path) == BackfillResult()
    assert values(backfill_ranges(ledger.rows())) == []
    with pytest.raises(SessionGapConflictError, match="did not finish"):
        merge_delivery(create_df(spark, [make_click(5)]), load.table_path)


def test_expiry_preserves_weekly_counts_across_failures_and_retries(
    spark, load, ledger, monkeypatch
):
    def get_weekly_history():
        return values(retention.weekly_history(load.table.read(spark), load.table_path))

    files_before = list_files_by_day(load.table_path)
    next_week = ("2019-10-07", 1, 0, 1, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retention, "retire_days", stop)
        retention.expire_days(spark, load.table_path, october(2))
    assert get_weekly_history() == [("2019-09-30", 2, 3, 2, 4), next_week]

    retired_paths = retention.expire_days(spark, load.table_path, october(2))
    assert [path.name for path in retired_paths] == ["event_date=2019-10-01"]
    assert get_weekly_history() == [("2019-09-30", 2, 3, 2, 4), next_week]

    retention.expire_days(spark, load.table_path, october(7))
    assert get_weekly_history() == [("2019-09-30", 0, 5, 2, 4), next_week]
    assert values(load.table.read(spark), "event_date") == [october(8)]
    assert values(lineage(ledger.rows()), "event_date") == [october(7), october(8)]
    assert list_files_by_day(load.table_path) == files_before


def test_expired_partitions_are_not_reloaded(spark, load, ledger):
    unfinished_load = replace(load, days=DayRange("2019-09-20", october(2)))
    ledger.start(
        warehouse_name(spark, load.table_path),
        unfinished_load.days,
        5,
        unfinished_load.inputs,
        options=unfinished_load.options,
    )
    retention.expire_days(spark, load.table_path, october(3))

    assert run_backfill(spark, load.table_path) == BackfillResult()
    assert merge_delivery(create_df(spark, [make_click(5)]), load.table_path) == 0
    assert run_load(spark, load).written_rows == 2
    assert values(load.table.read(spark), "event_date") == [october(3), october(8)]


@pytest.mark.parametrize("broadcast_users", [0, retention.BROADCAST_USERS])
def test_erasure_rewrites_only_affected_partitions_and_retires_empty_ones(
    spark, load, monkeypatch, broadcast_users
):
    monkeypatch.setattr(retention, "BROADCAST_USERS", broadcast_users)
    users_df = create_df(spark, [make_click(0, user) for user in (2, 2, 99, None)])
    files_before = list_files_by_day(load.table_path)

    assert [path.name for path in retention.erase_users(users_df, load.table_path)] == [
        "event_date=2019-10-02"
    ]

    expected = values(
        sessionize(create_df(spark, [row for row in CLICKS if row["user_id"] != 2]))
    )
    assert (
        values(load.table.read(spark))
        == values(day_folder.read_days(spark, load.table_path))
        == expected
    )
    assert [
        day
        for day, files in list_files_by_day(load.table_path).items()
        if files != files_before[day]
    ] == ["2019-10-01"]


def test_rewritten_retired_partition_contains_only_new_rows(spark, tmp_path):
    store_sessions(create_df(spark, [make_click(0)]), str(tmp_path))
    day_folder.retire_days(spark, str(tmp_path), [october(1)])
    store_sessions(create_df(spark, [make_click(0, user=2)]), str(tmp_path))
    assert values(day_folder.read_days(spark, str(tmp_path)), "user_id") == [2]


def test_remove_parts_rejects_paths_outside_temp_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="do not lie in"):
        create_app_temp_folder(spark, "table").remove_parts(
            [SharedPath(spark, str(tmp_path))]
        )
    assert Path(tmp_path).exists()


def test_resessionize_shuffles_rows_at_most_once(spark, tmp_path):
    session = spark.newSession()
    table_path = str(tmp_path)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store_sessions(create_df(session, LARGE_PAYLOAD_CLICKS), table_path)
    assert (
        count_large_payload_shuffles(
            session, lambda: resessionize(session, table_path, gap_minutes=30)
        )
        <= 1
    )
    assert values(day_folder.read_days(session, table_path)) == values(
        sessionize(create_df(session, LARGE_PAYLOAD_CLICKS), 30)
    )
