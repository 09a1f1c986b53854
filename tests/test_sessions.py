from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickloom.operators.events import timestamped_events, filter_date_range
from clickloom.operators.sessions import find_sessions, sessionize, build_slot_spans
from clickloom.parameters import DayRange
from clickloom.queries.dataset import read_table
from clickloom.schemas import TABLE_SCHEMA
from tests.rows import (
    DAY,
    KST_MIDNIGHT,
    START_EPOCH_SECONDS,
    make_click,
    events,
    create_df,
    kst,
    october,
    session_id,
    utc,
    values,
)


def get_ordered_session_ids(spark, rows, **options):
    sorted_rows = values(
        sessionize(create_df(spark, rows), **options),
        "user_id",
        "event_time_utc",
        "session_id",
    )
    return [row[-1] for row in sorted_rows]


def test_inactivity_gap_starts_new_session(spark):
    rows = [
        make_click(0),
        make_click(240),
        make_click(600),
        make_click(1800),
        make_click(660, user=2),
    ]
    expected = [
        session_id(0),
        session_id(0),
        session_id(600),
        session_id(1800),
        session_id(660, user=2),
    ]
    assert get_ordered_session_ids(spark, rows) == expected
    assert get_ordered_session_ids(spark, rows[::-1]) == expected


@pytest.mark.parametrize(("pause", "sessions"), [(0, 1), (299, 1), (300, 2), (301, 2)])
def test_session_splits_at_exact_gap_threshold(spark, pause, sessions):
    assert (
        len(
            set(
                get_ordered_session_ids(
                    spark, [make_click(100), make_click(100 + pause)]
                )
            )
        )
        == sessions
    )


def test_session_id_combines_user_id_and_start_epoch_second(spark):
    assert (
        get_ordered_session_ids(spark, [make_click(0), make_click(60)])
        == ["1_1569888000"] * 2
    )


def test_preserves_source_columns(spark):
    source_fields = {
        "category_id": 2**53 + 1,
        "category_code": "a.b",
        "brand": " 한빛 ",
        "price": 1.5,
        "user_session": "s",
    }
    result_df = sessionize(
        create_df(spark, [make_click(KST_MIDNIGHT, 7, "cart", 3, **source_fields)])
    )
    timestamps = (utc(KST_MIDNIGHT), kst(KST_MIDNIGHT))
    session_fields = (session_id(KST_MIDNIGHT, 7), kst(KST_MIDNIGHT))
    assert result_df.schema.simpleString() == TABLE_SCHEMA.simpleString()
    assert values(result_df) == [
        (
            *timestamps,
            "cart",
            3,
            2**53 + 1,
            "a.b",
            " 한빛 ",
            1.5,
            7,
            "s",
            *session_fields,
            october(2),
        )
    ]


def test_invalid_rows_are_dropped_and_do_not_merge_sessions(spark):
    rows = [
        make_click(0),
        make_click(200, user=None),
        make_click("2019-10-01 00:03:20.0"),
        make_click(None),
        make_click(400),
    ]
    assert get_ordered_session_ids(spark, rows) == [session_id(0), session_id(400)]


@pytest.mark.parametrize("user", [1, None])
def test_strict_mode_raises_on_invalid_timestamp(spark, user):
    with pytest.raises(PySparkException, match="event_time is not valid: 'soon'"):
        get_ordered_session_ids(
            spark, [make_click(0), make_click("soon", user)], strict=True
        )


def test_strict_mode_drops_rows_with_null_timestamp_or_user(spark):
    assert get_ordered_session_ids(
        spark, [make_click(0), make_click(None), make_click(5, user=None)], strict=True
    ) == [session_id(0)]


@pytest.mark.parametrize("gap", [0, -5, 2.5, True, None])
def test_rejects_invalid_session_gap(spark, gap):
    with pytest.raises(ValueError, match="session gap"):
        sessionize(create_df(spark, []), gap_minutes=gap)


def test_date_filter_preserves_session_start(spark):
    sessionized_df = sessionize(
        create_df(spark, [make_click(KST_MIDNIGHT - 10), make_click(KST_MIDNIGHT + 10)])
    )
    filtered_df = filter_date_range(
        sessionized_df, DayRange("2019-10-02", "2019-10-02")
    )
    assert values(filtered_df, "event_date", "session_id") == [
        (date(2019, 10, 2), session_id(KST_MIDNIGHT - 10))
    ]


def test_sessions_continue_from_earlier_rows(spark):
    earlier_df = sessionize(
        create_df(
            spark,
            [make_click(0), make_click(250), make_click(500), make_click(100, user=2)],
        )
    )
    later_rows = [make_click(799), make_click(400, user=2)]
    assert get_ordered_session_ids(spark, later_rows, earlier=earlier_df) == [
        session_id(0),
        session_id(400, user=2),
    ]


def test_span_count_is_bounded_for_high_volume_user(spark):
    events_df = spark.range(3 * DAY).selectExpr(
        "1L AS user_id", f"{START_EPOCH_SECONDS} + id DIV 3 AS event_second"
    )
    assert build_slot_spans(events_df).count() == DAY // 300
    assert values(find_sessions(events_df)) == [
        (1, START_EPOCH_SECONDS, START_EPOCH_SECONDS + DAY - 1, 3 * DAY)
    ]


@pytest.mark.parametrize(("gap", "sessions"), [(5, 9919), (60, 9147), (720, 3292)])
def test_session_counts_match_session_window_with_gap_minus_one_second(
    spark, medium_data, gap, sessions
):
    # Subtract one second because Spark's session_window merges events that are exactly the gap apart.
    events_df = timestamped_events(read_table(spark, medium_data, "events"), "ts")
    timestamped_df = events_df.withColumn("time", F.timestamp_seconds("event_second"))
    windows_df = timestamped_df.groupBy(
        "user_id", F.session_window("time", f"{60 * gap - 1} seconds")
    ).count()
    assert find_sessions(events_df, gap).count() == windows_df.count() == sessions


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    user_times=st.lists(
        st.tuples(
            st.integers(-1, 1), st.integers(-40, 40), st.sampled_from([0, 0, 1, 59])
        ),
        min_size=20,
    ),
    origin=st.sampled_from([KST_MIDNIGHT, -START_EPOCH_SECONDS]),
    gap=st.sampled_from([1, 5, 7]),
)
def test_sessions_match_sequential_reference_implementation(
    spark, user_times, origin, gap
):
    user_times = sorted(
        (user, origin + 60 * minute + second) for user, minute, second in user_times
    )
    expected = []
    for i, (user, time) in enumerate(user_times):
        is_same_session = (
            i > 0
            and user_times[i - 1][0] == user
            and time - user_times[i - 1][1] < 60 * gap
        )
        expected.append(expected[-1] if is_same_session else session_id(time, user))
    rows = [make_click(time, user) for user, time in user_times]
    assert get_ordered_session_ids(spark, rows, gap_minutes=gap) == expected
    assert find_sessions(events(spark, rows), gap).count() == len(set(expected))
