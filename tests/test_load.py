from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException

from clickloom.operators.quality import audit_sessions, reconcile_row_counts
from clickloom.operators.sessions import sessionize
from clickloom.parameters import DayRange
from clickloom.plans.backfill import BackfillResult, run_backfill
from clickloom.plans.load import Load, run_load, store_sessions, warehouse_name
from clickloom.plans.report import load_then_report, run_report
from clickloom.plans.requests import run_requests
from clickloom.schemas import REQUEST_SCHEMA, TABLE_SCHEMA
from clickloom.sources.catalog import CatalogTable
from clickloom.sources.day_folder import read_days, register_temp_view
from clickloom.sources.ledger import RunLedger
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
    write_parquet,
)

OCTOBER = DayRange("2019-10-01", "2019-10-31")


def single_day_range(day: int) -> DayRange:
    return DayRange(october(day), october(day))


@pytest.fixture
def load(tmp_path, catalog_table):
    """Return a Load whose input has one click per day from September 30 to October 3."""
    input_path = write_csv(
        tmp_path / "export.csv", [make_click(day * DAY) for day in range(-1, 3)]
    )
    return Load(
        [input_path],
        str(tmp_path / "table"),
        str(tmp_path / "table"),
        OCTOBER,
        catalog_table,
    )


def test_load_creates_external_table_with_snappy_partitions_and_records_run(
    spark, load
):
    result = run_load(spark, load)

    table_df = load.table.read(spark)
    assert table_df.schema == TABLE_SCHEMA
    assert values(table_df, "event_date") == [october(1), october(2), october(3)]
    assert result.written_rows == 3
    assert spark.catalog.getTable(load.table.sql_name).tableType == "EXTERNAL"
    files = list(Path(load.table_path).glob("event_date=*/*.parquet"))
    assert [
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    ] == ["SNAPPY"] * 3
    states_df = RunLedger(spark, load.ledger_path).states()
    assert values(
        states_df,
        "run_id",
        "state",
        "start_date",
        "end_date",
        "session_gap_minutes",
        "inputs",
    ) == [(result.run_id, "success", october(1), october(31), 5, list(load.inputs))]


def test_temp_view_ignores_ledger_in_table_directory(spark, load):
    run_load(spark, load)
    register_temp_view(spark, load.table_path, "loaded_days")
    assert values(spark.sql("SELECT count(*), max(event_date) FROM loaded_days")) == [
        (3, october(3))
    ]


def test_reload_overwrites_only_partitions_with_new_rows(spark, load, tmp_path):
    run_load(spark, load)
    files_before = list_files_by_day(load.table_path)
    second_load = replace(
        load,
        inputs=[
            write_csv(
                tmp_path / "again.csv",
                [make_click(DAY, user=2), make_click(DAY, user=3)],
            )
        ],
    )

    for _ in range(2):
        run_load(spark, second_load)
        actual = values(load.table.read(spark), "event_date", "user_id")
        assert actual == [
            (october(1), 1),
            (october(2), 2),
            (october(2), 3),
            (october(3), 1),
        ]
    assert [
        day
        for day, files in list_files_by_day(load.table_path).items()
        if files != files_before[day]
    ] == ["2019-10-02"]


def test_load_without_repair_exposes_new_rows_only_in_registered_partitions(
    spark, load, tmp_path
):
    run_load(spark, replace(load, days=single_day_range(1)))
    assert values(load.table.read(spark), "user_id") == [1]
    reload_path = write_csv(
        tmp_path / "again.csv", [make_click(0, user=2), make_click(DAY, user=3)]
    )

    run_load(spark, replace(load, inputs=[reload_path], repair_partitions=False))
    assert values(load.table.read(spark), "user_id") == [2]
    load.table.register_partitions(spark)
    assert values(load.table.read(spark), "user_id") == [2, 3]


def test_failed_load_is_recorded_and_leaves_table_unchanged(spark, load, tmp_path):
    run_load(spark, load)
    files_before = list_files_by_day(load.table_path)
    # The malformed timestamp is synthetic test data.
    malformed_path = write_csv(
        tmp_path / "damaged.csv", [make_click(0, user=2), make_click("noon")]
    )

    with pytest.raises(PySparkException, match="event_time is not valid"):
        run_load(spark, replace(load, inputs=[malformed_path], strict=True))

    assert list_files_by_day(load.table_path) == files_before
    (state, error), _ = values(
        RunLedger(spark, load.ledger_path).states(), "state", "error_text"
    )
    assert state == "failed" and "event_time is not valid" in error


def test_restart_recovers_interrupted_run_and_completes_table(
    spark, load, monkeypatch, caplog
):
    with monkeypatch.context() as patch:
        patch.setattr(RunLedger, "succeed", lambda *_: None)
        interrupted_run = run_load(
            spark, replace(load, days=single_day_range(1), repair_partitions=False)
        )

    restarted_run = run_load(spark, load)

    assert "1 run(s) never ended" in caplog.text
    states = dict(
        values(RunLedger(spark, load.ledger_path).states(), "run_id", "state")
    )
    assert states == {
        interrupted_run.run_id: "recovered",
        restarted_run.run_id: "success",
    }
    assert values(load.table.read(spark), "event_date") == [
        october(1),
        october(2),
        october(3),
    ]


def test_backfill_skips_days_loaded_by_later_runs(spark, load, tmp_path):
    delayed_path = tmp_path / "delayed.csv"
    with pytest.raises(AnalysisException):
        run_load(spark, replace(load, inputs=[str(delayed_path)], gap_minutes=30))
    run_load(spark, replace(load, days=single_day_range(2)))
    write_csv(
        delayed_path, [make_click(second, user=2) for second in (0, 600, DAY, 2 * DAY)]
    )

    backfill_result = run_backfill(spark, load.table_path, load.ledger_path)

    assert [result.written_rows for result in backfill_result.loaded] == [2, 1]
    expected = [
        session_id(DAY),
        session_id(0, 2),
        session_id(0, 2),
        session_id(2 * DAY, 2),
    ]
    assert values(load.table.read(spark), "session_id") == expected
    assert run_backfill(spark, load.table_path) == BackfillResult()


def test_backfill_uses_ledger_options_and_continues_after_failure(
    spark, load, tmp_path
):
    def make_daily_load(day, rows, **options):
        input_path = write_parquet(tmp_path / f"{day}.parquet", rows)
        return replace(
            load,
            inputs=[input_path],
            days=single_day_range(day),
            input_format="parquet",
            **options,
        )

    run_load(spark, make_daily_load(2, [make_click(KST_MIDNIGHT + DAY - 1)]))
    ledger = RunLedger(spark, load.ledger_path)
    continuation_load = make_daily_load(
        3, [make_click(KST_MIDNIGHT + DAY)], continue_sessions=True
    )
    for interrupted_load in (
        make_daily_load(1, [make_click("noon")], strict=True),
        continuation_load,
    ):
        ledger.start(
            warehouse_name(spark, interrupted_load.table_path),
            interrupted_load.days,
            5,
            interrupted_load.inputs,
            options=interrupted_load.options,
        )

    result = run_backfill(spark, load.table_path)

    assert list(result.still_to_load) == [single_day_range(1)] and "not valid" in str(
        result.still_to_load[single_day_range(1)]
    )
    assert (
        values(load.table.read(spark), "session_id")
        == [session_id(KST_MIDNIGHT + DAY - 1)] * 2
    )
    assert values(ledger.states(), "state") == [
        "failed",
        "recovered",
        "recovered",
        "success",
        "success",
    ]


def test_backfill_does_not_infer_input_format(spark, load):
    RunLedger(spark, load.ledger_path).start(
        warehouse_name(spark, load.table_path), load.days, 5, load.inputs
    )
    assert list(run_backfill(spark, load.table_path).still_to_load) == [load.days]
    assert (
        run_backfill(spark, load.table_path, input_format="csv", table=load.table)
        .loaded[0]
        .written_rows
        == 3
    )


def test_load_rejects_table_registered_at_different_location(spark, load, tmp_path):
    run_load(spark, load)
    with pytest.raises(ValueError, match="already stands for"):
        run_load(spark, replace(load, table_path=str(tmp_path / "elsewhere")))
    assert list_files_by_day(tmp_path / "elsewhere") == {}


def test_table_path_supports_special_characters(spark, load, tmp_path):
    for _ in range(2):
        run_load(spark, replace(load, table_path=str(tmp_path / "it's 100% new")))
    assert load.table.read(spark).count() == 3


@pytest.mark.parametrize(
    ("continue_sessions", "stale_events"), [(True, [0, 0, 0]), (False, [0, 432, 1])]
)
def test_daily_loads_split_multi_day_session_unless_continuation_is_enabled(
    spark, load, tmp_path, continue_sessions, stale_events
):
    seconds_by_day = {
        1: [KST_MIDNIGHT - 299],
        2: range(KST_MIDNIGHT, KST_MIDNIGHT + DAY, 200),
        3: [KST_MIDNIGHT + DAY],
    }
    for day, seconds in seconds_by_day.items():
        input_path = write_csv(
            tmp_path / f"{day}.csv", [make_click(second) for second in seconds]
        )
        run_load(
            spark,
            replace(
                load,
                inputs=[input_path],
                days=single_day_range(day),
                continue_sessions=continue_sessions,
            ),
        )

    table_df = load.table.read(spark)
    assert [
        stale_count
        for _, stale_count in values(
            audit_sessions(table_df), "event_date", "stale_events"
        )
    ] == stale_events
    assert (
        set(values(table_df, "session_id")) == {session_id(KST_MIDNIGHT - 299)}
    ) == continue_sessions


def test_extreme_dates_round_trip_through_storage(spark, tmp_path):
    raw_df = create_df(
        spark,
        [
            make_click("0001-01-02 00:00:00"),
            make_click("1582-10-10 00:00:00"),
            make_click("9999-12-31 00:00:00"),
        ],
    )
    store_sessions(raw_df, str(tmp_path))
    columns = ["string(event_time_utc)", "string(event_date)", "session_id"]
    assert values(read_days(spark, str(tmp_path)).selectExpr(*columns)) == values(
        sessionize(raw_df).selectExpr(*columns)
    )


def test_reconciliation_accounts_for_all_rows_and_detects_missing_row(spark):
    stored_rows = [make_click(0), make_click(0)]
    raw_df = create_df(
        spark,
        [
            *stored_rows,
            make_click(DAY),
            make_click(0, user=None),
            make_click(-DAY),
            make_click("noon", user=None),
        ],
    )
    assert values(
        reconcile_row_counts(raw_df, sessionize(create_df(spark, stored_rows)), OCTOBER)
    ) == [
        (date(2019, 9, 30), 1, 0, 0, 1, 0),
        (october(1), 3, 0, 1, 0, 2),
        (october(2), 1, 0, 0, 0, 0),
        (None, 1, 1, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"inputs": []},
        {"inputs": [""]},
        {"table_path": " "},
        {"ledger_path": None},
        {"days": None},
        {"gap_minutes": 0},
    ],
)
def test_load_rejects_invalid_parameters_on_construction(load, change):
    with pytest.raises(ValueError):
        replace(load, **change)


@pytest.mark.parametrize(
    "last",
    [
        None,
        "2019-09-30",
        "2019-11-31",
        "2019/10/02",
        "20191002",
        "2019-10-02 ",
        datetime(2019, 10, 2),
    ],
)
def test_day_range_rejects_missing_invalid_and_reversed_dates(last):
    with pytest.raises(ValueError, match="the last day"):
        DayRange("2019-10-01", last)


@pytest.mark.parametrize("name", ["", "a.b", "a`b", "a b"])
def test_catalog_table_rejects_invalid_names(name):
    with pytest.raises(ValueError, match="the table name"):
        CatalogTable(table=name)


def test_report_returns_and_prints_weekly_user_and_session_counts(
    spark, load, tmp_path, capsys
):
    monday = 6 * DAY
    rows = [
        make_click(monday),
        make_click(monday + 60),
        make_click(monday + 900),
        make_click(monday + DAY, 2),
        make_click(monday + 7 * DAY),
    ]

    report_df = load_then_report(
        spark, replace(load, inputs=[write_csv(tmp_path / "weeks.csv", rows)])
    )

    assert [tuple(row) for row in report_df.collect()] == [
        ("2019-10-07", 2, 3),
        ("2019-10-14", 1, 1),
    ]
    users_output, sessions_output = capsys.readouterr().out.split(
        "Weekly active sessions"
    )
    assert "wau_users" in users_output and "wau_sessions" in sessions_output
    assert sessions_output.index("2019-10-07") < sessions_output.index("2019-10-14")


def test_report_prunes_partitions_outside_date_range(spark, load):
    run_load(spark, load)
    for file in Path(load.table_path).glob("event_date=2019-10-03/*.parquet"):
        file.write_bytes(b"made-up damage that fails any reader")
    report_df = run_report(
        spark, load.table, DayRange("2019-10-01", "2019-10-02"), show=False
    )
    assert values(report_df) == [("2019-09-30", 1, 2)]


def test_report_is_skipped_when_load_fails(spark, load, tmp_path, capsys):
    with pytest.raises(AnalysisException):
        load_then_report(spark, replace(load, inputs=[str(tmp_path / "absent.csv")]))
    assert "Weekly" not in capsys.readouterr().out


def test_requests_continue_after_rejections_and_failures(spark, load, tmp_path):
    (tmp_path / "nothing").mkdir()
    date_range = {"start_date": "2019-10-01", "end_date": "2019-10-02"}
    requests = [
        {
            "request_id": 3,
            "inputs": [*load.inputs, str(tmp_path / "nothing")],
            **date_range,
        },
        {"request_id": 2, "inputs": list(load.inputs), **date_range},
        {
            "request_id": 1,
            "inputs": list(load.inputs),
            **date_range,
            "session_gap_minutes": 0,
        },
    ]

    outcomes_df = run_requests(
        create_df(spark, requests, REQUEST_SCHEMA),
        load.table_path,
        load.ledger_path,
        load.table,
    )

    assert values(outcomes_df) == [
        (1, "rejected", 0, 0, 0, 0),
        (2, "success", 2, 2, 2, 2),
        (3, "failed", 0, 2, 2, 2),
    ]
    assert values(RunLedger(spark, load.ledger_path).states(), "state") == [
        "failed",
        "success",
    ]
