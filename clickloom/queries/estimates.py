"""Approximate aggregations and sampling for date ranges where routine exact counts are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import estimates
from clickloom.operators.sessions import find_sessions
from clickloom.operators.visits import session_columns
from clickloom.plans.sketches import read_daily_sketches, store_daily_sketches
from clickloom.queries.dataset import read_events, read_table
from clickloom.sources.scratch import create_work_folder


def approx_weekly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly active users and sessions.

    Avoids sorting and sessionization. User counts come from a sketch accurate to about 2%;
    sessions are counted by their first events.
    """
    return estimates.weekly_activity_estimate(read_events(spark, data_dir))


def approx_users_from_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly and monthly distinct users.

    Distinct counts are not additive, but sketches are mergeable, so a new period needs no rescan of
    the events. Includes a total row for all dates. Estimates are accurate to about 2%.
    """
    sketch_dir = create_work_folder(spark, "daily-sketches")
    store_daily_sketches(read_events(spark, data_dir), sketch_dir)
    return estimates.estimate_users_per_period(read_daily_sketches(spark, sketch_dir))


def approx_pause_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly quantiles of inter-event gaps to check that the session gap is still appropriate.

    Returns one row per week and `percent_point` (25, 50, 75, 90 and 99). Each gap is assigned to the
    week of its later event.
    """
    return estimates.pause_quantiles(read_events(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users and products with at least 0.1% of raw rows, such as bots and best sellers.

    Run before a load to check for data skew. Includes all rows, regardless of timestamp.
    """
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "shop_events"))


APPROX_HEAVY_KEYS_SQL = """
SELECT key_kind, key_id, count(*) AS approx_rows
FROM (SELECT unnest(['user', 'product']) AS key_kind, unnest([user_id, product_id]) AS key_id FROM shop_events)
WHERE key_id IS NOT NULL GROUP BY 1, 2 QUALIFY count(*) * 1000 >= sum(count(*)) OVER (PARTITION BY key_kind)"""


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of departments.

    Shows which audiences a campaign would reach twice. The error in both estimates is within about 2%
    of the union size.
    """
    return estimates.audience_overlap(read_events(spark, data_dir))


def sample_whole_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions for a deterministic 10% sample of users.

    Event-level sampling would fragment sessions. Selection depends only on the user ID, so it is
    stable across reruns and as rows are added.
    """
    sessions = find_sessions(
        estimates.sample_users(read_events(spark, data_dir), fraction=0.1)
    )
    return sessions.select(*session_columns(), "events").drop("session_end_kst")
