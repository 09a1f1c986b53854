"""Tests for late-arriving events whose date partitions have already been loaded."""

import pytest

from clickloom.operators import copies, late
from clickloom.operators.sessions import sessionize
from clickloom.plans.deliveries import merge_delivery
from clickloom.plans.load import store_sessions
from clickloom.schemas import DELIVERY_SCHEMA, SOURCE_COLUMNS
from clickloom.sources.day_folder import read_days
from tests.rows import (
    DAY,
    KST_MIDNIGHT,
    make_click,
    events,
    list_files_by_day,
    create_df,
    october,
    session_id,
    utc,
    values,
)
from tests.traffic import LARGE_PAYLOAD_CLICKS, count_large_payload_shuffles


def merge_into_new_table(spark, path, stored_rows, late_rows, gap_minutes=5):
    """Create a table and merge late rows into it; return the new event count and the date partitions written."""
    store_sessions(create_df(spark, stored_rows), str(path), gap_minutes=gap_minutes)
    files_before = list_files_by_day(path)
    inserted_count = merge_delivery(create_df(spark, late_rows), str(path), gap_minutes)
    return inserted_count, [
        day
        for day, files in list_files_by_day(path).items()
        if files != files_before.get(day)
    ]


def assert_matches_full_load(spark, path, rows, gap_minutes=5):
    assert values(read_days(spark, str(path))) == values(
        sessionize(create_df(spark, rows), gap_minutes)
    )


def deliveries(spark, rows_by_delivery):
    rows = [
        {
            "delivery_no": delivery_no,
            "delivered_at": utc(delivery_no * DAY + 0.5),
            **row,
        }
        for delivery_no, late_rows in rows_by_delivery.items()
        for row in late_rows
    ]
    return create_df(spark, rows, DELIVERY_SCHEMA)


def test_late_event_merges_two_sessions_and_rewrites_only_its_partition(
    spark, tmp_path
):
    stored_rows = [make_click(0), make_click(0), make_click(400), make_click(DAY)]
    resent_rows = [make_click("2019-10-01 00:00:00"), make_click(DAY)]
    assert merge_into_new_table(
        spark, tmp_path, stored_rows, [make_click(200), make_click(200), *resent_rows]
    ) == (1, ["2019-10-01"])
    assert_matches_full_load(spark, tmp_path, [*stored_rows, make_click(200)])

    files_before = list_files_by_day(tmp_path)
    assert merge_delivery(create_df(spark, [make_click(200)]), str(tmp_path)) == 0
    assert list_files_by_day(tmp_path) == files_before


def test_extending_session_past_midnight_does_not_rewrite_first_partition(
    spark, tmp_path
):
    stored_rows = [make_click(KST_MIDNIGHT - 299)]
    late_rows = [make_click(KST_MIDNIGHT)]
    assert merge_into_new_table(spark, tmp_path, stored_rows, late_rows) == (
        1,
        ["2019-10-02"],
    )
    assert_matches_full_load(spark, tmp_path, stored_rows + late_rows)


def test_earlier_session_start_updates_session_id_in_all_its_partitions(
    spark, tmp_path
):
    stored_rows = [
        *(make_click(second) for second in range(100, 3 * DAY, 3000)),
        make_click(6 * DAY),
    ]
    _, rewritten_days = merge_into_new_table(
        spark, tmp_path, stored_rows, [make_click(0)], gap_minutes=60
    )
    assert rewritten_days == ["2019-10-01", "2019-10-02", "2019-10-03", "2019-10-04"]
    assert_matches_full_load(
        spark, tmp_path, [*stored_rows, make_click(0)], gap_minutes=60
    )


def test_multi_day_session_gap_spans_days_without_events(spark, tmp_path):
    stored_rows = [make_click(day * DAY) for day in (0, 4, 6, 8, 20)]
    late_rows = [make_click(2 * DAY)]
    merge_into_new_table(
        spark, tmp_path, stored_rows, late_rows, gap_minutes=3 * 24 * 60
    )
    assert_matches_full_load(
        spark, tmp_path, stored_rows + late_rows, gap_minutes=3 * 24 * 60
    )


def test_session_changes_are_classified_as_merged_moved_or_extended(spark):
    stored_rows = [
        make_click(0),
        make_click(400),
        make_click(100, 2),
        make_click(0, 3),
        make_click(0, 4),
        make_click(100, 4),
    ]
    late_rows = [
        make_click(200),
        make_click(0, 2),
        make_click(200, 2),
        make_click(299, 3),
        make_click(50, 4),
        make_click(400, 4),
        make_click(0, 5),
    ]
    assert values(
        late.session_changes(events(spark, stored_rows), events(spark, late_rows))
    ) == [
        (session_id(0), session_id(0), 1, "merged"),
        (session_id(400), session_id(0), 1, "merged"),
        (session_id(100, 2), session_id(0, 2), 2, "moved"),
        (session_id(0, 3), session_id(0, 3), 3, "extended"),
    ]


def test_restatements_cover_every_delivery_even_without_valid_events(spark):
    deliveries_df = deliveries(
        spark,
        {
            1: [make_click(0, 2)],
            2: [make_click(None)],
            5: [make_click(200), make_click(7 * DAY)],
        },
    )
    assert values(
        late.weekly_restatements(
            create_df(spark, [make_click(0), make_click(400)]), deliveries_df
        )
    ) == [
        (1, "2019-09-30", 2, 3, 1, 1),
        (2, "2019-09-30", 2, 3, 0, 0),
        (5, "2019-09-30", 2, 2, 0, -1),
        (5, "2019-10-07", 1, 1, 1, 1),
    ]


def test_lateness_counts_event_as_new_only_on_first_arrival(spark):
    deliveries_df = deliveries(
        spark,
        {
            1: [make_click(0), make_click(5), make_click(5)],
            2: [make_click(5), make_click(3 * DAY)],
        },
    )
    assert values(
        late.summarize_lateness(create_df(spark, [make_click(0)]), deliveries_df)
    ) == [
        (1, october(1), 3, 1, DAY),
        (2, october(1), 1, 0, 2 * DAY - 5),
        (2, october(4), 1, 1, -DAY),
    ]


def test_duplicate_matching_is_exact_and_null_safe(spark):
    export_df = create_df(
        spark,
        [
            make_click(0),
            make_click(0),
            make_click(0, brand=""),
            make_click("2019-10-01 00:00:00"),
        ],
    )
    counts_df = copies.count_duplicates(export_df, create_df(spark, [make_click(0)]))
    assert values(counts_df, "copies", "late_copies") == [(1, 0), (1, 0), (3, 1)]


@pytest.mark.parametrize("row_count", [3, copies.BROADCAST_FINGERPRINTS + 1])
def test_fingerprint_collision_is_not_treated_as_duplicate(spark, row_count):
    # Hashing skips nulls, so the same string in either of two adjacent columns produces the same fingerprint.
    existing_df = create_df(spark, [make_click(0, brand="x")])
    incoming_df = create_df(
        spark,
        [
            make_click(0, brand="x"),
            make_click(0, category_code="x"),
            make_click(0, category_code="x"),
        ],
    )
    assert values(
        copies.find_new_rows(incoming_df, existing_df, SOURCE_COLUMNS, row_count),
        "category_code",
    ) == ["x"]


def test_merge_does_not_shuffle_stored_rows_and_writes_one_file_per_partition(
    spark, tmp_path
):
    late_rows = [make_click(second - 10, user=0) for second in (1200, DAY, 2 * DAY)]
    store_sessions(create_df(spark, LARGE_PAYLOAD_CLICKS), str(tmp_path))
    assert (
        count_large_payload_shuffles(
            spark, lambda: merge_delivery(create_df(spark, late_rows), str(tmp_path))
        )
        == 0
    )
    assert [len(files) for files in list_files_by_day(tmp_path).values()] == [1, 1, 1]
    assert_matches_full_load(spark, tmp_path, LARGE_PAYLOAD_CLICKS + late_rows)


def test_applies_all_session_id_updates_above_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("clickloom.plans.deliveries.BROADCAST_RENAMES", 1)
    stored_rows = [make_click(0), make_click(400), make_click(DAY)]
    late_rows = [make_click(200), make_click(DAY - 1)]
    assert merge_into_new_table(spark, tmp_path, stored_rows, late_rows) == (
        2,
        ["2019-10-01", "2019-10-02"],
    )
    assert_matches_full_load(spark, tmp_path, stored_rows + late_rows)
