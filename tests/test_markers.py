"""Tests for run history stored as marker files. The malformed bodies are synthetic test data."""

import json
from datetime import datetime

from clickloom.operators.runs import current_states, reliability, repairs
from clickloom.schemas import LEDGER_SCHEMA, MARKER_SCHEMA
from clickloom.sources.markers import (
    markers_to_ledger_rows,
    parse_markers,
    read_marker_files,
)
from tests.rows import create_df, october, run, utc, values

STARTED_BODY = json.dumps(
    {
        "state": "started",
        "timestamp": "2019-11-03T06:30:00.123456789Z",
        "startDate": "2019-10-01",
        "endDate": "2019-10-02",
        "sessionGapMinutes": 5,
        "inputs": ["b", "a"],
    }
)
STARTED_AT = datetime(2019, 11, 3, 6, 30, 0, 123456)
BODY_COLUMNS = (
    "marked_at",
    "start_date",
    "end_date",
    "session_gap_minutes",
    "inputs",
    "error_text",
)


def marker(body, state="success", run_id="r"):
    return {
        "marker_path": f"lake/w/_jobs/state={state}/{run_id}/marker.json",
        "modified_at": utc(0),
        "body": body,
    }


def parse_marker_rows(spark, *markers):
    return parse_markers(create_df(spark, list(markers), MARKER_SCHEMA))


def test_parses_state_from_path_and_parameters_from_body(spark):
    invalid_path_marker = {
        **marker(STARTED_BODY),
        "marker_path": "lake/w/_jobs/marker.json",
    }
    assert values(
        parse_marker_rows(spark, marker(STARTED_BODY), invalid_path_marker)
    ) == [
        (
            "lake/w",
            "r",
            "success",
            True,
            STARTED_AT,
            october(1),
            october(2),
            5,
            ["b", "a"],
            None,
        )
    ]


def test_error_text_supports_escape_sequences_and_unescaped_tabs(spark):
    body = '{"error":"no \\"space\\"\\n\tleft \\ud55c"}'
    assert values(parse_marker_rows(spark, marker(body, "failed")), "error_text") == [
        'no "space"\n\tleft 한'
    ]


def test_body_must_be_single_valid_json_object(spark):
    invalid_bodies = [
        "",
        " ",
        "null",
        "[]",
        STARTED_BODY[:-1],
        STARTED_BODY * 2,
        STARTED_BODY + "]",
        "{},{}",
        "{'error':'x'}",
    ]
    parsed_df = parse_marker_rows(spark, *map(marker, invalid_bodies))
    assert values(parsed_df, "readable", *BODY_COLUMNS) == [(False, *[None] * 6)] * len(
        invalid_bodies
    )


def test_invalid_fields_become_null_without_affecting_valid_fields(spark):
    fields = {
        "timestamp": 5,
        "startDate": "2019-11-31",
        "endDate": "2019-10-02",
        "sessionGapMinutes": "5",
    }
    parsed_df = parse_marker_rows(spark, marker(json.dumps({**fields, "inputs": [1]})))
    assert values(parsed_df, "readable", *BODY_COLUMNS) == [
        (True, None, None, october(2), None, None, None)
    ]


def test_markers_to_ledger_rows_preserves_run_states(spark):
    markers = [
        marker(STARTED_BODY, "success", "done"),
        marker("", "started", "open"),
        marker(STARTED_BODY, "recovered", "twice"),
        marker('{"error":"late"}', "failed", "twice"),
    ]
    states_df = current_states(
        markers_to_ledger_rows(create_df(spark, markers, MARKER_SCHEMA))
    )
    assert values(states_df, "run_id", "state", "started_at", "error_text") == [
        ("done", "success", STARTED_AT, None),
        ("open", "started", utc(0), None),
        ("twice", "failed", STARTED_AT, "late"),
    ]


def test_reads_marker_files_from_multiple_warehouses(spark, tmp_path):
    for warehouse, state in (("east", "success"), ("west", "started")):
        marker_dir = tmp_path / warehouse / "_jobs" / f"state={state}" / "r"
        marker_dir.mkdir(parents=True)
        (marker_dir / "marker.json").write_text(STARTED_BODY)
    parsed_df = parse_markers(read_marker_files(spark, f"{tmp_path}/*"))
    assert values(parsed_df, "warehouse", "state", "start_date") == [
        (f"file:{tmp_path}/east", "success", october(1)),
        (f"file:{tmp_path}/west", "started", october(1)),
    ]


def test_imported_runs_do_not_affect_durations_and_unknown_states_are_ignored(spark):
    markers_df = create_df(
        spark,
        [marker(STARTED_BODY), marker(STARTED_BODY, "archived", "old")],
        MARKER_SCHEMA,
    )
    native_rows = run("timed", warehouse="lake/w", started=0, success=60) + run(
        "broken", (1, 2), "lake/w", started=0, failed=9
    )
    ledger_df = markers_to_ledger_rows(markers_df).union(
        create_df(spark, native_rows, LEDGER_SCHEMA)
    )
    assert values(reliability(ledger_df), "runs", "open_runs", "median_seconds") == [
        (3, 0, 60.0)
    ]
    assert values(repairs(ledger_df), "repair_run_id", "repair_seconds") == [
        ("r", None)
    ]


def test_empty_marker_file_is_imported_as_open_run(spark, tmp_path):
    for run_id, body in (("cut short", ""), ("100% whole", STARTED_BODY)):
        marker_dir = tmp_path / "_jobs" / "state=started" / run_id
        marker_dir.mkdir(parents=True)
        (marker_dir / "marker.json").write_text(body)
    states_df = current_states(
        markers_to_ledger_rows(read_marker_files(spark, str(tmp_path)))
    )
    assert values(states_df, "warehouse", "run_id", "state") == [
        (f"file:{tmp_path}", run_id, "started")
        for run_id in ("100% whole", "cut short")
    ]
