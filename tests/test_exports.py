"""Tests for reading export files. The malformed lines are synthetic test data."""

import gzip

import pytest

from clickloom.operators.events import usable_events
from clickloom.operators.quality import find_invalid_lines
from clickloom.plans.load import quarantine_invalid_lines
from clickloom.schemas import LINE_SCHEMA, SOURCE_COLUMNS
from clickloom.sources.exports import read_csv_events
from clickloom.sources.lines import read_lines, unpack_lines, unpacked_folder
from tests.rows import make_click, create_df, values, write_csv

HEADER = ",".join(SOURCE_COLUMNS)
EVENT_TIME = "2019-10-01 00:00:00 UTC"

# (raw line, expected parsed row, expected quarantine reason)
LINE_CASES = [
    (
        f'{EVENT_TIME},view,1,2,a.b,"Ré, 한",1.25e2,7,s',
        (EVENT_TIME, "view", 1, 2, "a.b", "Ré, 한", 125.0, 7, "s"),
        None,
    ),
    (
        f'{EVENT_TIME}, View ,"1",,"","c:\\",,7,',
        (EVENT_TIME, " View ", 1, None, None, "c:\\", None, 7, None),
        None,
    ),
    (
        f"{EVENT_TIME},view,7.0,2,a,b,3,7,s",
        (EVENT_TIME, "view", None, 2, "a", "b", 3.0, 7, "s"),
        "bad_number",
    ),
    (
        f"{EVENT_TIME},view,1,{2**63},a,b,3,7,s",
        (EVENT_TIME, "view", 1, None, "a", "b", 3.0, 7, "s"),
        "bad_number",
    ),
    (
        f"{EVENT_TIME},view,1,2,a,b,free,7,s",
        (EVENT_TIME, "view", 1, 2, "a", "b", None, 7, "s"),
        "bad_number",
    ),
    (
        f"{EVENT_TIME},view,x,2,a,b,3,7",
        (EVENT_TIME, "view", None, 2, "a", "b", 3.0, 7, None),
        "field_count",
    ),
    (
        f"{EVENT_TIME},view,1,2,a,b,3,7,s,",
        (EVENT_TIME, "view", 1, 2, "a", "b", 3.0, 7, "s"),
        "field_count",
    ),
    (
        f"{EVENT_TIME},view,1,2,a,b,3,guest,s",
        (EVENT_TIME, "view", 1, 2, "a", "b", 3.0, None, "s"),
        "no_user",
    ),
    (f"{EVENT_TIME},view", (EVENT_TIME, "view", *[None] * 7), "no_user"),
    (",,,,,,,,", (None,) * 9, "bad_time"),
    ("# a note", ("# a note", *[None] * 8), "bad_time"),
]


@pytest.fixture
def export(tmp_path):
    """Write a CSV file whose header is on the third line and lists the columns in reverse order."""
    path = tmp_path / "export.csv"
    lines = [
        "",
        "  ",
        ",".join(reversed(SOURCE_COLUMNS)),
        *(text for text, _, _ in LINE_CASES),
        " ",
    ]
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def create_csv_lines_df(spark, lines_by_path):
    rows = [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in lines_by_path.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return create_df(spark, rows[::-1], LINE_SCHEMA)


def test_columns_are_mapped_by_position_and_malformed_fields_are_null(spark, export):
    assert [tuple(row) for row in read_csv_events(spark, export).collect()] == [
        row for _, row, _ in LINE_CASES
    ]


def test_quarantine_records_each_invalid_line_with_its_first_error(
    spark, export, tmp_path
):
    invalid_df = quarantine_invalid_lines(
        read_lines(spark, export), str(tmp_path / "faulty")
    )
    expected = [
        (line_no, text, reason)
        for line_no, (text, _, reason) in enumerate(LINE_CASES, 4)
        if reason
    ]
    assert values(invalid_df, "line_no", "line_text", "reason") == expected
    assert list((tmp_path / "faulty").glob("*.parquet"))


def test_dropped_line_count_matches_rows_filtered_out_by_load(spark, export):
    dropped_count = (
        find_invalid_lines(read_lines(spark, export)).filter("dropped").count()
    )
    assert (
        usable_events(read_csv_events(spark, export)).count()
        == len(LINE_CASES) - dropped_count
    )


def test_files_directories_and_globs_are_read_in_one_scan(spark, tmp_path):
    file_path = write_csv(tmp_path / "one.csv", [make_click(0, user=1)])
    write_csv(tmp_path / "folder" / "user_id=9" / "two.csv", [make_click(0, user=2)])
    (tmp_path / "three.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\n{EVENT_TIME},,,,,,,3,\r\n".encode())
    )
    result_df = read_csv_events(
        spark, [file_path, str(tmp_path / "folder"), str(tmp_path / "*.gz")]
    )
    assert values(result_df, "user_id") == [1, 2, 3]


@pytest.mark.parametrize("paths", [[], None, "", [" "]])
def test_rejects_empty_input_paths(spark, paths):
    with pytest.raises(ValueError, match="input path"):
        read_csv_events(spark, paths)


def test_line_numbers_are_continuous_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    (tmp_path / "long.txt").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 1001))
    )
    result_df = read_lines(session, str(tmp_path / "long.txt"))
    assert values(result_df, "line_no", "line_text") == [
        (line_no, str(line_no)) for line_no in range(1, 1001)
    ]


@pytest.mark.parametrize("lines_per_file", [1, 3, 100])
def test_unpacked_archive_yields_same_rows_for_any_chunk_size(
    spark, tmp_path, lines_per_file
):
    lines_by_path = {
        "x/long.csv": [
            "",
            "",
            " ",
            "",
            "not a header",
            "a",
            "",
            "",
            "",
            "b",
            HEADER,
            "c",
        ],
        "x/_header-only.csv": [HEADER],
        "loose.csv": [HEADER, "d"],
    }
    folders = unpack_lines(
        create_csv_lines_df(spark, lines_by_path),
        str(tmp_path / "files"),
        lines_per_file,
    )
    assert values(read_csv_events(spark, folders), "event_time") == [
        "a",
        "b",
        "c",
        "d",
        "event_time",
    ]


@pytest.mark.parametrize("folder", ["2019-10", "a/b", "50% [new] {x}*", "가을"])
def test_resolves_archive_folder_after_unpacking(spark, tmp_path, folder):
    root = str(tmp_path / "files")
    unpack_lines(
        create_csv_lines_df(
            spark,
            {f"{folder}/a.csv": [HEADER, "mine"], "other/a.csv": [HEADER, "theirs"]},
        ),
        root,
    )
    assert values(
        read_csv_events(spark, unpacked_folder(root, folder)), "event_time"
    ) == ["mine"]
