"""Compare approximate query results with exact results on edge-case data and the shop dataset."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickloom.operators import estimates as operators
from clickloom.queries import definitions as sql
from clickloom.queries import estimates
from clickloom.sources.scratch import materialize_and_measure
from tests.compare import sql_rows
from tests.rows import make_click, events, create_df, values


@pytest.fixture(params=["awkward_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def close(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_weekly_estimates_are_close_to_the_exact_counts(spark, data_dir):
    query = "SELECT week_start_kst, count(DISTINCT user_id), count(DISTINCT session_id) FROM clicks GROUP BY 1"
    exact = sorted(sql_rows(data_dir, f"{sql.WITH_SESSIONS} {query}"))
    for actual, expected in zip(
        values(estimates.approx_weekly_active(spark, data_dir)), exact, strict=True
    ):
        assert actual[0] == expected[0] and all(map(close, actual[1:], expected[1:]))


def test_daily_sketches_roll_up_to_every_period(spark, data_dir):
    user_days = sql_rows(
        data_dir, f"{sql.WITH_EVENTS} SELECT DISTINCT event_date, user_id FROM usable"
    )
    first_day = min(user_days)[0]
    days, users = defaultdict(set), defaultdict(set)
    for day, user in user_days:
        starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
            "all": first_day,
        }
        for period in starts.items():
            days[period].add(day)
            users[period].add(user)

    actual = values(estimates.approx_users_from_daily_summaries(spark, data_dir))

    assert [row[:2] for row in actual] == sorted(days)
    for grain, start, active_days, approx_users in actual:
        assert active_days == len(days[grain, start]) and close(
            approx_users, len(users[grain, start])
        )


def test_high_cardinality_sketch_is_compact_accurate_and_ignores_duplicates(spark):
    def measure_sketch(copies: int, partitions: int) -> tuple[int, int]:
        df = spark.range(500_000 * copies, numPartitions=partitions).selectExpr(
            "1 AS day", "id % 500000 AS user_id"
        )
        sketch_df = operators.sketch_users(df, "day")
        return tuple(
            sketch_df.select(
                F.theta_sketch_estimate("users"), F.length("users")
            ).first()
        )

    estimate, size_bytes = measure_sketch(copies=1, partitions=2)
    assert close(estimate, 500_000) and size_bytes < 129 * 1024
    assert measure_sketch(copies=3, partitions=7) == (estimate, size_bytes)


def test_overlap_estimates_are_close_for_every_department_pair(spark, data_dir):
    user_lists = sql_rows(
        data_dir,
        f"{sql.WITH_EVENTS} SELECT department, list(user_id) FROM usable GROUP BY 1",
    )
    audiences = {department: set(users) for department, users in user_lists}

    actual = values(estimates.approx_audience_overlap(spark, data_dir))

    assert [row[:2] for row in actual] == list(combinations(sorted(audiences), 2))
    for left, right, est_union, est_overlap in actual:
        union = len(audiences[left] | audiences[right])
        overlap = len(audiences[left] & audiences[right])
        assert (
            0 <= est_overlap <= est_union
            and close(est_union, union)
            and close(est_overlap, overlap, scale=union)
        )


def test_each_department_pair_appears_exactly_once_across_blocks(spark):
    rows = [
        make_click(0, user, category_code=name)
        for i, name in enumerate("abcdefg")
        for user in (i, i + 1)
    ]
    overlaps = {
        (left, right): int(ord(right) - ord(left) == 1)
        for left, right in combinations("abcdefg", 2)
    }
    result_df = operators.audience_overlap(events(spark, rows), departments_per_block=2)
    assert values(result_df) == [
        (*pair, 4 - overlap, overlap) for pair, overlap in overlaps.items()
    ]


def test_pause_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = "SELECT week_start_kst, list(pause ORDER BY pause) FROM clicks WHERE pause IS NOT NULL GROUP BY 1"
    weekly_pauses = dict(sql_rows(data_dir, f"{sql.WITH_SESSIONS} {query}"))

    actual = values(estimates.approx_pause_quantiles(spark, data_dir))

    assert [row[:2] for row in actual] == [
        (week, pct) for week in sorted(weekly_pauses) for pct in (25, 50, 75, 90, 99)
    ]
    for week, pct, count, seconds in actual:
        min_rank = bisect_left(weekly_pauses[week], seconds) + 1
        max_rank = bisect_right(weekly_pauses[week], seconds)
        tolerance = 0.005 * count + 1
        assert count == len(weekly_pauses[week]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_heavy_hitters_are_found_in_one_scan(spark, small_data, monkeypatch, capsys):
    def explain_and_materialize(df, *args, **metrics):
        df.explain()
        return materialize_and_measure(df, *args, **metrics)

    monkeypatch.setattr(operators, "materialize_and_measure", explain_and_materialize)
    result_df = estimates.approx_heavy_keys(spark, small_data)
    assert capsys.readouterr().out.count("FileScan") == 1 and "shop_events" not in str(
        result_df.inputFiles()
    )


def test_heavy_hitter_threshold_excludes_null_keys(spark):
    rows = [
        make_click(None, user, product=None) for user in (1, 1, 2, 3, 4, 5, None, None)
    ] + [make_click(0, None, product=7)]
    assert values(operators.find_heavy_hitters(create_df(spark, rows), one_in=3)) == [
        ("product", 7, 1),
        ("user", 1, 2),
    ]


def test_sample_contains_all_sessions_for_about_ten_percent_of_users(spark, data_dir):
    query = "SELECT session_id, user_id, session_start_kst, events FROM visits"
    sessions = sql_rows(data_dir, f"{sql.WITH_SESSIONS} {query}")
    actual = values(estimates.sample_whole_users(spark, data_dir))
    all_users, sampled_users = ({row[1] for row in rows} for rows in (sessions, actual))
    assert (
        abs(len(sampled_users) - 0.1 * len(all_users))
        <= 1.2 * math.sqrt(len(all_users)) + 1
    )
    assert actual == sorted(row for row in sessions if row[1] in sampled_users)


def test_sample_membership_is_stable_when_users_are_added(spark):
    small_df, large_df = (
        operators.sample_users(spark.range(count).toDF("user_id"))
        for count in (500, 5000)
    )
    assert values(small_df) == values(large_df.filter("user_id < 500"))
