"""Tests for model accuracy on holdout dates and recovery of known patterns in synthetic data."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickloom.functions import times
from clickloom.models import (
    forecast,
    product_vectors,
    propensity,
    recommendations,
    robots,
    segments,
    session_gap,
)
from clickloom.parameters import DayRange
from clickloom.queries import definitions as sql
from clickloom.queries import learning
from clickloom.queries.dataset import read_events
from tests.compare import assert_matches_sql, sql_rows
from tests.rows import DAY, HOUR, make_click, events, values
from tests.traffic import record_calls, count_rows_by_partition

BEFORE_CUTOFF = f"event_date < DATE '{learning.CUTOFF}'"


def compute_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("tables", ["medium_data", "large_data"])
@pytest.mark.parametrize(
    ("query", "outcome", "least_area", "most_bias"),
    [
        (learning.predict_session_purchase, "purchased", 0.6, 0.05),
        (learning.predict_weekly_return, "returned", 0.75, 0.1),
    ],
)
def test_holdout_predictions_meet_auc_and_bias_thresholds(
    spark, request, tables, query, outcome, least_area, most_bias
):
    predictions_pdf = query(spark, request.getfixturevalue(tables)).toPandas()
    assert (
        compute_auc(predictions_pdf[outcome], predictions_pdf.probability) >= least_area
    )
    assert (
        abs(predictions_pdf.probability.mean() - predictions_pdf[outcome].mean())
        <= most_bias
    )


def test_every_holdout_session_has_label_and_probability(spark, awkward_data):
    predictions_df = learning.predict_session_purchase(spark, awkward_data).where(
        "probability BETWEEN 0 AND 1"
    )
    reference_sql = f"""{sql.WITH_SESSIONS}
        SELECT session_id, count(*) FILTER (event_type = 'purchase') > 0 AS purchased
        FROM clicks WHERE session_start_kst >= DATE '{learning.CUTOFF}' GROUP BY 1"""
    assert_matches_sql(predictions_df.drop("probability"), awkward_data, reference_sql)


def test_every_known_user_has_label_and_probability(spark, awkward_data):
    predictions_df = learning.predict_weekly_return(spark, awkward_data).where(
        "probability BETWEEN 0 AND 1"
    )
    reference_sql = f"""{sql.WITH_EVENTS}
        SELECT user_id, bool_or(event_date - DATE '{learning.CUTOFF}' BETWEEN 0 AND 6) AS returned
        FROM usable GROUP BY 1 HAVING bool_or({BEFORE_CUTOFF})"""
    assert_matches_sql(predictions_df.drop("probability"), awkward_data, reference_sql)


@pytest.mark.parametrize(
    ("model", "key", "seconds_seen"),
    [
        (propensity.session_purchase, "session_id", 3 * DAY + 21 * HOUR),
        (propensity.weekly_return, "user_id", 0),
    ],
)
def test_future_events_do_not_leak_into_predictions(
    spark, medium_data, model, key, seconds_seen
):
    full_df = read_events(spark, medium_data)
    truncated_df = full_df.where(
        F.col("event_second") < times.seoul_midnight(learning.CUTOFF) + seconds_seen
    )
    truncated_scores, full_scores = (
        dict(values(model(df, learning.CUTOFF), key, "probability"))
        for df in (truncated_df, full_df)
    )
    assert truncated_scores and truncated_scores == pytest.approx(
        {entity_id: full_scores[entity_id] for entity_id in truncated_scores}, abs=1e-6
    )


@pytest.mark.parametrize("tables", ["medium_data", "large_data"])
def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(
    spark, request, tables
):
    segments_pdf = learning.user_segments(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    log_counts = np.log1p(segments_pdf[list(segments.COUNT_COLUMNS)])
    features = (log_counts - log_counts.mean()) / log_counts.std(ddof=0)
    centroids = features.groupby(segments_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.3 * (features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("buyers", [0, 2])
def test_users_with_identical_activity_share_segment(spark, buyers):
    rows = [
        make_click(0, user, "purchase" if user < buyers else "view")
        for user in range(4)
    ]
    segments_df = (
        segments.segment_users(events(spark, rows))
        .select("purchases", "segment")
        .distinct()
    )
    assert (
        len(set(values(segments_df, "segment")))
        == segments_df.count()
        == (2 if buyers else 1)
    )


def get_products_by_user(data_dir: str, condition: str) -> dict[int, set[int]]:
    statement = f"SELECT user_id, list(product_id) FROM usable WHERE product_id IS NOT NULL AND {condition} GROUP BY 1"
    return {
        user: set(products)
        for user, products in sql_rows(data_dir, f"{sql.WITH_EVENTS} {statement}")
    }


def validate_and_collect_recommendations(recommendations_df) -> dict[int, list[int]]:
    """Return ranked products per user, asserting consecutive ranks from 1 and finite, non-increasing scores."""
    ranked_by_user = defaultdict(list)
    for user, rank, product, score in values(recommendations_df):
        assert rank == len(ranked_by_user[user]) + 1 and math.isfinite(score)
        assert rank == 1 or score <= ranked_by_user[user][-1][1]
        ranked_by_user[user].append((product, score))
    return {
        user: [product for product, _ in ranked]
        for user, ranked in ranked_by_user.items()
    }


@pytest.mark.parametrize("tables", ["medium_data", "large_data"])
def test_recommendation_hit_rate_beats_popularity_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history = get_products_by_user(data_dir, BEFORE_CUTOFF)
    holdout = get_products_by_user(data_dir, f"NOT {BEFORE_CUTOFF}")
    user_counts = Counter(
        product for products in history.values() for product in products
    )
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline = {
        user: [p for p in popular_products[: len(seen) + 10] if p not in seen][:10]
        for user, seen in history.items()
    }

    def count_hits(products_by_user: dict[int, list[int]]) -> int:
        return sum(
            not holdout.get(user, set()).isdisjoint(products)
            for user, products in products_by_user.items()
        )

    model_hits = count_hits(
        validate_and_collect_recommendations(
            learning.recommend_products(spark, data_dir)
        )
    )
    assert model_hits > count_hits(baseline)


def test_recommends_ten_unseen_products_to_every_user_with_history(spark, awkward_data):
    history = get_products_by_user(awkward_data, BEFORE_CUTOFF)
    all_products = set().union(*history.values())
    recommended = validate_and_collect_recommendations(
        learning.recommend_products(spark, awkward_data)
    )
    assert recommended.keys() == history.keys()
    assert all(
        len(set(recommended[user]) & (all_products - seen)) == 10
        for user, seen in history.items()
    )


def test_recommends_fewer_products_when_candidates_are_exhausted(spark):
    rows = [make_click(0, 1, product=product) for product in (1, 2, 3)] + [
        make_click(0, 2, product=2)
    ]
    assert validate_and_collect_recommendations(
        recommendations.recommend(events(spark, rows))
    ) == {2: [1, 3]}


def test_session_gap_fit_recovers_known_mixture_parameters(spark):
    rng = Random(5)
    gaps = [
        round(rng.lognormvariate(*((4, 0.6) if rng.random() < 0.7 else (10, 1.0))))
        for _ in range(5000)
    ]
    rows = [make_click(second) for second in accumulate(gaps, initial=0)]

    ((gap_count, *mixture_params, boundary),) = values(
        session_gap.fit_session_gap(events(spark, rows * 2))
    )

    weight, short_mean, short_sd, long_mean, long_sd = mixture_params
    short_density = (
        weight / short_sd * math.exp(-(((boundary - short_mean) / short_sd) ** 2) / 2)
    )
    long_density = (
        (1 - weight)
        / long_sd
        * math.exp(-(((boundary - long_mean) / long_sd) ** 2) / 2)
    )
    assert gap_count == 5000 and mixture_params == pytest.approx(
        [0.7, 4, 0.6, 10, 1.0], abs=0.06
    )
    assert short_mean < boundary < long_mean and short_density == pytest.approx(
        long_density
    )


@pytest.mark.parametrize(("pauses", "fit"), [(99, []), (100, [(100, 0.25, 0.25)])])
def test_session_gap_fit_requires_100_gaps_and_enforces_minimum_stddev(
    spark, pauses, fit
):
    evenly_spaced_df = events(
        spark, [make_click(60 * step) for step in range(pauses + 1)]
    )
    assert (
        values(
            session_gap.fit_session_gap(evenly_spaced_df),
            "pauses",
            "short_sd",
            "long_sd",
        )
        == fit
    )


def test_forecast_beats_training_mean_baseline(spark, large_data):
    training_days = learning.FORECAST_LEARNING_DAYS
    baseline_sql = f"""{sql.WITH_EVENTS} SELECT department, count(DISTINCT (event_date, user_id)) / {training_days.day_count}
        FROM usable WHERE event_date BETWEEN DATE '{training_days.first}' AND DATE '{training_days.last}' GROUP BY 1"""
    forecast_pdf = learning.forecast_daily_users(spark, large_data).toPandas()
    high_traffic_pdf = forecast_pdf.assign(
        usual=forecast_pdf.department.map(dict(sql_rows(large_data, baseline_sql)))
    ).query("usual >= 200")
    assert (
        high_traffic_pdf.forecast_users - high_traffic_pdf.actual_users
    ).abs().sum() < (high_traffic_pdf.usual - high_traffic_pdf.actual_users).abs().sum()


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark):
    weekly_pattern = [4, 4, 4, 4, 8, 8, 0]
    daily_users = [40 if day == 24 else weekly_pattern[day % 7] for day in range(42)]
    training_rows = [
        make_click(day * DAY, user, category_code="a.b")
        for day, count in enumerate(daily_users)
        for user in range(count)
    ]
    holdout_rows = [
        make_click(42 * DAY, category_code="a"),
        make_click(42 * DAY, category_code="new"),
    ]

    forecast_df = forecast.forecast_department_users(
        events(spark, training_rows + holdout_rows),
        DayRange("2019-10-01", "2019-11-11"),
    )

    assert values(forecast_df, "department", "event_date", "actual_users")[:2] == [
        ("a", date(2019, 11, 12), 1),
        ("a", date(2019, 11, 13), 0),
    ]
    assert [row[-1] for row in values(forecast_df)] == pytest.approx(weekly_pattern)


def test_co_viewed_products_have_similar_vectors(spark):
    rng = Random(3)
    rows = [
        make_click(10 * step, user, product=10 * (user % 4) + rng.randrange(6))
        for user in range(80)
        for step in range(8)
    ]
    products, vectors = map(
        np.array,
        zip(*values(product_vectors.learn_product_vectors(events(spark, rows)))),
    )
    similarity = vectors @ vectors.T
    same_group = products[:, None] // 10 == products // 10
    assert len(products) == 24 and similarity.diagonal() == pytest.approx(1)
    assert similarity[same_group].min() > similarity[~same_group].max()


def test_single_product_has_unit_vector(spark):
    vectors_df = product_vectors.learn_product_vectors(
        events(spark, [make_click(0)]), dimensions=4, passes=1
    )
    assert values(
        vectors_df.withColumn("own", product_vectors.dot_product("vector", "vector")),
        "own",
    ) == [1]


def test_continuously_active_user_has_highest_robot_score(spark, awkward_data):
    scores = values(
        learning.robot_scores(spark, awkward_data), "robot_score", "user_id"
    )
    assert scores[-1][1] == 99 and 0 <= scores[0][0] and scores[-1][0] < 1


def test_identical_users_have_zero_robot_score(spark):
    scores_df = robots.score_robots(
        events(spark, [make_click(0, user) for user in range(3)])
    )
    assert values(scores_df, "robot_score") == [0, 0, 0]


@pytest.mark.parametrize("users", [100, 400])
def test_recommendation_partition_size_stays_bounded_as_candidates_grow(
    spark, monkeypatch, users
):
    monkeypatch.setattr("clickloom.operators.skew.ROWS_PER_TASK", 200)
    ranking_calls = record_calls(monkeypatch, recommendations, "top_per_group")
    history_df = events(
        spark, [make_click(0, user, product=user % 20) for user in range(users)]
    )
    assert recommendations.recommend(history_df).count() == 10 * users
    assert max(count_rows_by_partition(ranking_calls[0][0]).values()) <= 300
