"""Detect bots by scoring how far each user's activity exceeds that of typical users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import shop, times
from clickloom.operators.sessions import session_spans, slot_minutes
from clickloom.parameters import DEFAULT_GAP_MINUTES
from clickloom.sources.scratch import materialize

# Features that are higher for bots than for humans: event rate, session length, active hours and browsing breadth.
FEATURE_COLUMNS = (
    "peak_events_per_minute",
    "longest_session_seconds",
    "clock_hours",
    "products_per_day",
)
MIN_SPREAD = 0.25


def score_robots(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Return each user's four features and a `robot_score` between 0 and 1.

    Each log-scaled feature contributes its excess over the 90th percentile, in units of the distance
    from the median to that percentile. Bots are rare, so they barely affect either quantile. The
    score is 0 if no feature exceeds the percentile, and 0.5 if every feature exceeds it by one unit.
    """
    user_features = materialize(_build_user_features(events, gap_minutes), "traits")
    quantiles = user_features.agg(
        *(
            F.percentile_approx(F.log1p(feature), [0.5, 0.9])
            for feature in FEATURE_COLUMNS
        )
    ).first()

    def scaled_excess(feature: str, median: float = 0.0, p90: float = 0.0) -> Column:
        return F.greatest(
            F.lit(0.0), (F.log1p(feature) - p90) / max(p90 - median, MIN_SPREAD)
        )

    mean_excess = sum(
        scaled_excess(feature, *(values or ()))
        for feature, values in zip(FEATURE_COLUMNS, quantiles)
    ) / len(FEATURE_COLUMNS)
    return user_features.withColumn("robot_score", 1 - F.pow(0.5, mean_excess))


def _build_user_features(events: DataFrame, gap_minutes: int) -> DataFrame:
    hour_of_day = F.pmod(times.period_number("first_second", times.HOUR), 24).cast(
        "int"
    )
    timing_features = (
        session_spans(events, gap_minutes, by=["event_date"])
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("events"),
            (F.max("events") / slot_minutes(gap_minutes)).alias(
                "peak_events_per_minute"
            ),
            F.max(F.col("last_second") - F.col("session_start")).alias(
                "longest_session_seconds"
            ),
            F.bit_count(
                F.bit_or(F.call_function("shiftleft", F.lit(1), hour_of_day))
            ).alias("clock_hours"),
            F.count_distinct("event_date").alias("active_days"),
        )
    )
    views = events.filter(shop.is_product_event(shop.VIEW))
    product_counts = views.groupBy("user_id").agg(
        F.count_distinct("product_id").alias("products")
    )
    return (
        timing_features.join(product_counts, "user_id", "left")
        .withColumn(
            "products_per_day", F.nvl("products", F.lit(0)) / F.col("active_days")
        )
        .select("user_id", "events", *FEATURE_COLUMNS)
    )
