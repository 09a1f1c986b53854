"""Queries that train models on the main export. Predictions are returned alongside actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
from clickloom.queries.dataset import read_events

CUTOFF = date(2019, 11, 18)
FORECAST_LEARNING_DAYS = DayRange("2019-10-01", "2019-11-23")


def predict_session_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probability at the start of each session from November 18 onward.

    Useful for targeting in-session offers. The model is trained on earlier dates, with features from
    only the session's first second and the user's history.
    """
    return propensity.session_purchase(read_events(spark, data_dir), CUTOFF)


def predict_weekly_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each existing user's probability of being active in the week of November 18.

    Users with a low `probability` are candidates for re-engagement. The prediction uses only data from
    before that week.
    """
    return propensity.weekly_return(read_events(spark, data_dir), CUTOFF)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by visit, browsing and purchase frequency.

    Counts are log-transformed so that a few heavy users do not dominate the clusters.
    Segment IDs are arbitrary.
    """
    return segments.segment_users(read_events(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, based on all browsing history before November 18.

    Products are scored by popularity within the categories the user browses, falling back to overall
    best sellers for any remaining slots.
    """
    return recommendations.recommend(
        read_events(spark, data_dir).filter(F.col("event_date") < CUTOFF)
    )


def learn_session_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the session gap from the data to validate the five-minute default.

    Returns one row modeling short and long inter-event gaps as a two-component Gaussian mixture over
    log seconds. The suggested session gap is exp(`boundary`), where both components are equally likely.
    The result is empty if there are fewer than 100 gaps.
    """
    return session_gap.fit_session_gap(read_events(spark, data_dir))


def forecast_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily users per department for the last week of November from earlier dates.

    The forecast is a recent baseline multiplied by a day-of-week factor. `actual_users` is included
    for evaluation.
    """
    return forecast.forecast_department_users(
        read_events(spark, data_dir), FORECAST_LEARNING_DAYS
    )


def product_vectors_from_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an embedding of each viewed product for similarity search.

    Products viewed in similar contexts have similar embeddings. Vectors are L2-normalized, so their
    dot product equals their cosine similarity.
    """
    return product_vectors.learn_product_vectors(read_events(spark, data_dir))


def robot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users for bot-like behavior by event rate, sustained activity, active hours and browsing pattern.

    Returns one row per user with those four features and a `robot_score` from 0 to 1. Scoring is
    unsupervised and also detects bots that pause often enough to evade the four-hour rule.
    """
    return robots.score_robots(read_events(spark, data_dir))
