"""Example-based tests for the user, session and event gap reports."""

from datetime import datetime

from clickloom.operators import engagement, pauses, visits, weekly
from clickloom.operators.events import stored_events
from clickloom.operators.sessions import sessionize
from clickloom.parameters import DayRange
from tests.rows import (
    DAY,
    HOUR,
    KST_MIDNIGHT,
    make_click,
    events,
    create_df,
    kst,
    october,
    session_id,
    utc,
    values,
)

OCTOBER = DayRange("2019-10-01", "2019-10-31")
WEEK = 7 * DAY

# The start of Monday, October 7 in Seoul.
MONDAY = KST_MIDNIGHT + 5 * DAY


def test_session_spanning_week_boundary_counts_in_both_weeks(spark):
    rows = [
        make_click(-DAY, user=3),
        make_click(MONDAY - 1),
        make_click(MONDAY),
        make_click(MONDAY + 900),
        make_click(MONDAY + DAY, user=2),
    ]
    table_df = sessionize(create_df(spark, rows))
    expected = [("2019-09-30", 1, 1), ("2019-10-07", 2, 3)]

    report_df = weekly.weekly_activity(events(spark, rows), OCTOBER)

    assert (
        [tuple(row) for row in report_df.collect()]
        == values(weekly.weekly_activity_from_table(table_df, OCTOBER))
        == expected
    )
    assert values(weekly.weekly_users(table_df, OCTOBER), "wau_users") == [1, 2]
    assert values(weekly.weekly_sessions(table_df, OCTOBER), "wau_sessions") == [1, 3]
    assert values(weekly.with_sessions_per_user(report_df), "sessions_per_user") == [
        1,
        1.5,
    ]


def test_subtotals_count_a_session_once(spark):
    rows = [
        make_click(0, category_code="a.x"),
        make_click(200, kind=None),
        make_click(400, category_code="a.y"),
    ]
    assert values(
        weekly.weekly_activity_by_segment(events(spark, rows)).drop("week_start_kst")
    ) == [
        ("both", "a", "view", 1, 1),
        ("both", "unknown", "unknown", 1, 1),
        ("department", "a", "all", 1, 1),
        ("department", "unknown", "all", 1, 1),
        ("event_type", "all", "unknown", 1, 1),
        ("event_type", "all", "view", 1, 1),
        ("total", "all", "all", 1, 1),
    ]


def test_four_hour_session_flags_user_as_robot_in_all_weeks(spark):
    robot_clicks = [
        make_click(second) for second in (*range(0, 4 * HOUR + 1, 240), WEEK)
    ]
    human_clicks = [
        make_click(second, user=2)
        for second in (*range(0, 4 * HOUR, 240), 4 * HOUR - 1)
    ]
    assert values(
        weekly.weekly_activity_without_robots(
            events(spark, robot_clicks + human_clicks)
        )
    ) == [
        ("2019-09-30", 1, 1, 1, 61),
        ("2019-10-07", 0, 0, 1, 1),
    ]


def test_rolling_counts_look_back_before_range_and_include_empty_days(spark):
    rows = [
        make_click(-27 * DAY),
        make_click(-6 * DAY, user=2),
        make_click(-DAY, user=3),
        make_click(0, user=3),
    ]
    rolling_df = engagement.rolling_users(
        events(spark, rows), DayRange("2019-10-01", "2019-10-02")
    )
    assert values(rolling_df) == [
        (october(1), 1, 2, 3, 1 / 3),
        (october(2), 0, 1, 2, 0),
    ]


def test_retention_and_growth_track_user_returning_after_inactive_week(spark):
    events_df = events(
        spark,
        [
            make_click(0),
            make_click(2 * WEEK),
            make_click(0, user=2),
            make_click(WEEK, user=2),
        ],
    )
    assert values(engagement.retention(events_df), "weeks_since", "retention") == [
        (0, 1),
        (1, 0.5),
        (2, 0.5),
    ]
    assert values(engagement.growth_accounting(events_df)) == [
        ("2019-09-30", 2, 2, 0, 0, 0),
        ("2019-10-07", 1, 0, 1, 0, 1),
        ("2019-10-14", 1, 0, 0, 1, 1),
        ("2019-10-21", 0, 0, 0, 0, 1),
    ]


def test_streaks_and_active_days_use_kst_dates(spark):
    events_df = events(
        spark,
        [make_click(KST_MIDNIGHT - 1), make_click(KST_MIDNIGHT), make_click(4 * DAY)],
    )
    assert values(engagement.streaks(events_df)) == [
        (1, october(1), october(2), 2, None),
        (1, *[october(5)] * 2, 1, 2),
    ]
    assert values(engagement.active_days_per_week(events_df)) == [
        ("2019-09-30", 3, 1, 1)
    ]


def test_traffic_alerts_use_same_hour_of_other_weeks_as_baseline(spark):
    rows = [
        make_click(week * WEEK, user)
        for week, user_count in enumerate([5, 11, 0, 5, 10])
        for user in range(user_count)
    ]
    hourly_df = engagement.traffic_alerts(events(spark, rows), OCTOBER)
    assert hourly_df.count() == 31 * 24
    assert values(hourly_df.filter("alert <> 'none'")) == [
        (kst(WEEK), 11, 5, "spike"),
        (kst(2 * WEEK), 0, 5, "drop"),
    ]


def test_summaries_ignore_non_finite_prices_in_raw_and_stored_events(spark):
    purchases = [
        make_click(60, 1, "purchase", 7, price=price)
        for price in (10.0, -2.5, float("inf"), float("nan"), None)
    ]
    rows = [
        make_click(0, product=None),
        make_click(5, product=9),
        make_click(5, kind="cart", product=8),
        *purchases,
    ]
    for events_df in (
        events(spark, rows),
        stored_events(sessionize(create_df(spark, rows))),
    ):
        (summary,) = values(visits.summarize_sessions(events_df))
        assert summary == (
            session_id(0),
            1,
            kst(0),
            kst(60),
            60,
            8,
            2,
            1,
            5,
            3,
            7.5,
            8,
            7,
        )
        assert values(visits.profile_users(events_df)) == [
            (1, october(1), october(1), 1, 1, 8, 60, 5, 7.5)
        ]


def test_session_length_percentiles_are_not_interpolated(spark):
    rows = [make_click(0, user) for user in range(10)] + [
        make_click(10 * user, user) for user in range(1, 10)
    ]
    assert values(visits.session_lengths(events(spark, rows))) == [
        ("2019-09-30", 10, 0.1, 45, 40, 80, 90)
    ]


def test_token_counts_as_shared_only_across_sessions_of_same_user(spark):
    tokens_by_user = {1: {0: "a", 1: None}, 2: {0: "a", 1: "b", 900: "b"}, 3: {0: ""}}
    rows = [
        make_click(second, user, user_session=token)
        for user, tokens in tokens_by_user.items()
        for second, token in tokens.items()
    ]
    actual = values(
        visits.token_agreement(events(spark, rows)), "agreement", "sessions", "events"
    )
    assert actual == [
        ("no_token", 1, 1),
        ("same", 1, 2),
        ("several_tokens", 1, 2),
        ("shared_token", 1, 1),
    ]


def test_three_day_session_exceeds_one_day_lookback(spark):
    long_session_df = events(
        spark,
        [
            make_click(second)
            for second in range(KST_MIDNIGHT - 240, KST_MIDNIGHT + DAY + 1, 240)
        ],
    )
    (multi_day_session,) = values(visits.multi_day_sessions(long_session_df))
    assert multi_day_session == (
        session_id(KST_MIDNIGHT - 240),
        october(1),
        october(3),
        3,
        1,
        362,
        361,
    )
    assert values(
        visits.count_day_boundary_errors(long_session_df).filter("wrong_events > 0")
    ) == [
        (october(2), 0, 360, 360, 1),
        (october(3), 0, 1, 1, 1),
        (october(3), 1, 1, 1, 1),
    ]


def test_concurrency_treats_session_end_as_inclusive(spark):
    rows = [
        make_click(HOUR - 100),
        make_click(HOUR),
        make_click(HOUR - 200, user=2),
        make_click(HOUR - 100, user=2),
        make_click(HOUR + 1, 3),
    ]
    assert values(visits.concurrency(events(spark, rows))) == [
        (datetime(2019, 10, 1, 9), 2, 2, kst(HOUR - 100)),
        (datetime(2019, 10, 1, 10), 2, 1, kst(HOUR)),
    ]


def test_gap_is_assigned_to_one_event_when_timestamps_tie(spark):
    events_df = events(
        spark, [make_click(second) for second in (0, 299, 599, 599, HOUR + 599)]
    )
    assert values(pauses.annotate_event_gaps(events_df).drop("user_id")) == [
        (utc(0), None, 1, 1),
        (utc(299), 299, 0, 1),
        (utc(599), 0, 0, 2),
        (utc(599), 300, 1, 2),
        (utc(HOUR + 599), HOUR, 1, 3),
    ]
    assert values(pauses.histogram(events_df)) == [
        (0, 1, 1, 0.25),
        (256, 2, 1, 0.75),
        (2048, 1, 1, 1),
    ]
    assert values(pauses.gap_sweep(events_df, [5, 60, 61])) == [
        (5, 3, 1, 299 / 3, 299),
        (60, 2, 1, 599 / 2, 599),
        (61, 1, 0, HOUR + 599, HOUR + 599),
    ]
