"""Tests for recording runs in the ledger and deriving run states and date coverage from it."""

import re

import pytest

from clickloom.operators import coverage, runs
from clickloom.parameters import DayRange
from clickloom.schemas import LEDGER_SCHEMA
from clickloom.sources.filesystem import SharedPath
from clickloom.sources.ledger import LEDGER_FOLDER, RunLedger
from tests.rows import create_df, october, run, utc, values

PARAMETERS = (DayRange("2019-10-01", "2019-10-02"), 5, ["exports"])


@pytest.fixture
def ledger(spark, tmp_path):
    return RunLedger(spark, str(tmp_path))


def create_ledger_df(spark, *histories):
    return create_df(
        spark, [row for history in histories for row in history], LEDGER_SCHEMA
    )


def refuse_to_append(*_):
    raise OSError("made-up trouble with the ledger")


def test_new_ledger_is_empty_and_has_nothing_to_recover(ledger):
    assert ledger.rows().columns == LEDGER_SCHEMA.names
    assert values(ledger.recover()) == []


def test_run_has_date_prefixed_id_and_stays_started_until_completion(ledger):
    with ledger.run("w", *PARAMETERS) as run_id:
        assert re.fullmatch(r"\d{4}-\d\d-\d\d_[0-9a-f]{8}", run_id)
        assert values(ledger.states(), "state", "ended_at") == [("started", None)]
    assert values(ledger.states(), "run_id", "state") == [(run_id, "success")]


def test_records_exception_type_when_message_is_empty(ledger):
    with pytest.raises(KeyboardInterrupt), ledger.run("w", *PARAMETERS):
        raise KeyboardInterrupt
    assert values(ledger.states(), "state", "error_text", "inputs") == [
        ("failed", "KeyboardInterrupt", ["exports"])
    ]


def test_ledger_write_failure_does_not_mask_run_exception(ledger, monkeypatch):
    with pytest.raises(ZeroDivisionError), ledger.run("w", *PARAMETERS):
        monkeypatch.setattr(RunLedger, "append", refuse_to_append)
        raise ZeroDivisionError


def test_ledger_write_failure_does_not_fail_completed_run(ledger, monkeypatch, caplog):
    with ledger.run("w", *PARAMETERS):
        monkeypatch.setattr(RunLedger, "append", refuse_to_append)
    assert "cannot record" in caplog.text


def test_start_recovers_only_runs_in_same_warehouse(spark, ledger):
    ledger.append(
        create_ledger_df(
            spark, run("mine", started=0), run("theirs", warehouse="other", started=0)
        )
    )
    new_run_id = ledger.start("w", *PARAMETERS)
    states = dict(values(ledger.states(), "run_id", "state"))
    assert states == {"mine": "recovered", "theirs": "started", new_run_id: "started"}


def test_recovery_appends_one_row_per_crashed_run_and_is_idempotent(
    spark, ledger, caplog
):
    history_df = create_ledger_df(
        spark,
        run("a", started=0) * 2,
        run("b", started=0, paused=5),
        run("c", started=0, failed=5),
    )
    ledger.append(history_df)

    assert values(ledger.recover(), "run_id", "state") == [
        ("a", "recovered"),
        ("b", "recovered"),
    ]
    assert "2 run(s) never ended" in caplog.text
    assert values(ledger.recover()) == []
    assert values(ledger.rows().exceptAll(history_df), "run_id") == ["a", "b"]
    assert history_df.exceptAll(ledger.rows()).isEmpty()


def test_appends_are_compacted_and_streamed_exactly_once(
    spark, ledger, tmp_path, monkeypatch
):
    monkeypatch.setattr("clickloom.sources.ledger.APPENDS_PER_BUNDLE", 4)
    expected = []
    for _ in range(5):
        with ledger.run("w", *PARAMETERS) as run_id:
            expected += [(run_id, "started"), (run_id, "success")]

    assert values(ledger.rows(), "run_id", "state") == sorted(expected)
    # Two compacted files, plus the two appends from the last run.
    assert len(ledger.rows().inputFiles()) == 4
    writer = ledger.follow().writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.trigger(availableNow=True).start(
        str(tmp_path / "followed")
    ).awaitTermination()
    assert values(
        spark.read.parquet(str(tmp_path / "followed")), "run_id", "state"
    ) == sorted(expected)


def test_in_flight_append_is_not_lost_during_compaction(
    spark, ledger, tmp_path, monkeypatch
):
    monkeypatch.setattr("clickloom.sources.ledger.APPENDS_PER_BUNDLE", 1)
    ledger.append(create_ledger_df(spark, run("early", success=0)))
    in_flight_dir = tmp_path / LEDGER_FOLDER / "under-way"
    in_flight_dir.mkdir()
    new_run_id = ledger.start("w", *PARAMETERS)
    create_ledger_df(spark, run("slow", warehouse="other", started=0)).write.parquet(
        str(in_flight_dir), mode="append"
    )
    assert values(ledger.rows(), "run_id") == [new_run_id, "early", "slow"]


def test_incomplete_compaction_is_ignored(spark, ledger, monkeypatch):
    monkeypatch.setattr("clickloom.sources.ledger.APPENDS_PER_BUNDLE", 1)
    ledger.append(create_ledger_df(spark, run("early", success=0)))
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(SharedPath, "write", refuse_to_append)
        ledger.start("w", *PARAMETERS)
    assert values(ledger.rows(), "run_id") == ["early"]
    new_run_id = ledger.start("w", *PARAMETERS)
    assert values(ledger.rows(), "run_id") == [new_run_id, "early"]


def test_failure_takes_precedence_and_success_after_recovery_is_ignored(spark):
    history_df = create_ledger_df(
        spark,
        run("failed late", started=0, recovered=5, failed=9),
        run("given up", started=0, recovered=5, success=9),
        run("no start", success=9),
        run("tie", started=0, recovered=5, success=5),
        run("unknown", paused=0),
    )
    assert values(
        runs.current_states(history_df), "run_id", "state", "started_at", "ended_at"
    ) == [
        ("failed late", "failed", utc(0), utc(9)),
        ("given up", "recovered", utc(0), utc(5)),
        ("no start", "success", None, utc(9)),
        ("tie", "success", utc(0), utc(5)),
    ]


def test_reliability_reports_exact_median_duration_of_successful_runs(spark):
    durations_by_warehouse = {"even": [1, 1, 2.5, 90], "odd": [0.25, 0.5, 7]}
    successful_runs = [
        run(f"r{index}", warehouse=warehouse, started=0, success=duration)
        for warehouse, durations in durations_by_warehouse.items()
        for index, duration in enumerate(durations)
    ]
    history_df = create_ledger_df(
        spark,
        *successful_runs,
        run("x", warehouse="odd", started=0, failed=500),
        run("x", started=0),
    )
    assert values(runs.reliability(history_df)) == [
        ("even", 4, 4, 0, 0, 0, 1.75),
        ("odd", 4, 3, 1, 0, 0, 0.5),
        ("w", 1, 0, 0, 0, 1, None),
    ]


def test_runs_overlap_only_if_each_starts_before_the_other_ends(spark):
    history_df = create_ledger_df(
        spark,
        run("b", (1, 5), started=0, success=100),
        run("a", (4, 9), started=50, failed=200),
        run("c", started=100, success=150),
        run("never ended", started=0, recovered=500),
        run("elsewhere", warehouse="other", started=0, success=100),
    )
    assert values(runs.overlaps(history_df)) == [
        ("w", "a", "b", utc(50), utc(100), 2),
        ("w", "a", "c", utc(100), utc(150), 0),
    ]


def test_long_run_overlaps_every_run_within_its_interval(spark):
    count = 3 * runs.RANKS_PER_BLOCK
    short_runs = [
        run(f"short {index}", started=60 * index, success=60 * index + 60)
        for index in range(count)
    ]
    result_df = runs.overlaps(
        create_ledger_df(spark, run("long", started=0, success=60 * count), *short_runs)
    )
    assert values(result_df, "run_a") == ["long"] * count


def test_repair_is_first_subsequent_successful_run_covering_date_range(spark):
    history_df = create_ledger_df(
        spark,
        run("broken", (2, 3), started=10, failed=20),
        run("beyond repair", (2, 9), started=10, recovered=20),
        run("undated", started=10, failed=20),
        run("not later", (1, 4), started=10, success=30),
        run("too narrow", (3, 4), started=40, success=50),
        run("repair", (1, 3), started=1000, success=3000.5),
        run("second", (2, 3), started=2000, success=2001),
    )
    assert values(
        runs.repairs(history_df), "run_id", "repair_run_id", "repair_seconds"
    ) == [
        ("beyond repair", None, None),
        ("broken", "repair", 2990.5),
        ("undated", None, None),
    ]


def test_adjacent_failed_and_missing_days_merge_into_one_backfill_range(spark):
    history_df = create_ledger_df(
        spark,
        run("a", (1, 4), started=0, success=900),
        run("b", (3, 4), started=10, failed=20),
        run("c", (7, 8), started=30, success=40),
        run("d", (8, 8), started=50),
        run("reversed", (30, 20), started=60, failed=70),
    )
    assert values(coverage.backfill_ranges(history_df)) == [
        ("w", october(3), october(6), 4),
        ("w", october(8), october(8), 1),
    ]
    unfinished_loads = values(
        coverage.find_unfinished_loads(history_df), "run_id", "first_date", "last_date"
    )
    assert unfinished_loads == [
        ("b", october(3), october(4)),
        ("d", october(8), october(8)),
    ]


def test_lineage_reports_latest_successful_run_and_flags_session_gap_change(spark):
    history_df = create_ledger_df(
        spark,
        run("slow", (1, 2), started=0, success=900),
        run("quick", (2, 3), gap=30, started=10, success=20),
        run("apart", (5, 5), started=30, success=40),
        run("failed", (1, 9), started=1000, failed=1001),
    )
    assert values(
        coverage.lineage(history_df), "event_date", "loads", "run_id", "gap_changed"
    ) == [
        (october(1), 1, "slow", False),
        (october(2), 2, "slow", False),
        (october(3), 1, "quick", True),
        (october(5), 1, "apart", False),
    ]
