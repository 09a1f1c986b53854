"""Logistic regression models for session purchase and user return propensity, split by time to avoid leakage."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import shop, times
from clickloom.functions.shop import CART, PURCHASE, event_second_if_type
from clickloom.operators.sessions import SESSION, session_spans
from clickloom.parameters import DEFAULT_GAP_MINUTES
from clickloom.sources.scratch import materialize

REGULARIZATION = 0.002
MAX_ITERATIONS = 25
TOLERANCE = 1e-4

# Session and purchase pseudo-counts used to smooth each user's purchase rate.
PRIOR_SESSIONS, PRIOR_PURCHASES = 8.0, 0.8
QUICK_RETURN_SECONDS = 1800

TRAINING_WEEKS = 4
DECAY_DAYS = 14.0


def fit_probability(
    training_data: DataFrame, label: Column, features: list[Column]
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression over `features`.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    num_rows, num_positives = training_data.agg(F.count("*"), F.count_if(label)).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    examples = training_data.select(
        label.cast("double"), array_to_vector(F.array(*features))
    ).toDF("label", "features")
    model = LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(examples)
    margin = model.intercept + sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-margin))


def _flag(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


def session_purchase(
    events: DataFrame, cutoff: date, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Return the `purchased` label and predicted `probability` for each session from `cutoff` (Seoul time) onwards.

    Trains on events before `cutoff`. Features use only a session's first second and the user's earlier sessions.
    """
    cutoff_second = times.seoul_midnight(cutoff)
    sessions = materialize(
        _build_session_features(events, gap_minutes), "session-features"
    )
    features = [
        F.col("features")[name] for name in sessions.schema["features"].dataType.names
    ]
    purchased_by_cutoff = F.nvl(F.col("first_purchase") < cutoff_second, F.lit(False))
    probability = fit_probability(
        sessions.filter(F.col("session_start") < cutoff_second),
        purchased_by_cutoff,
        features,
    )
    return sessions.filter(F.col("session_start") >= cutoff_second).select(
        shop.session_key().alias("session_id"),
        F.col("first_purchase").isNotNull().alias("purchased"),
        probability.alias("probability"),
    )


def _build_session_features(events: DataFrame, gap_minutes: int) -> DataFrame:
    first_event_aggs = {
        "first_cart": F.min(event_second_if_type(CART)),
        "first_purchase": F.min(event_second_if_type(PURCHASE)),
    }
    sessions = (
        session_spans(events, gap_minutes, **first_event_aggs)
        .groupBy(*SESSION)
        .agg(
            F.max("last_second").alias("session_end"),
            *(F.min(name).alias(name) for name in first_event_aggs)
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    history_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("session_start")
    is_quick_return = (
        start - F.lag("session_end").over(user_window) < QUICK_RETURN_SECONDS
    )
    has_abandoned_cart = F.lag(
        F.col("first_cart").isNotNull() & F.col("first_purchase").isNull()
    ).over(user_window)

    def log_historical_rate(column: str) -> Column:
        return F.log(
            (F.count(column).over(history_window) + PRIOR_PURCHASES)
            / (F.count("*").over(history_window) + PRIOR_SESSIONS)
        )

    features = F.struct(
        _flag(F.col("first_purchase") == start).alias("opens_with_purchase"),
        _flag(F.col("first_cart") == start).alias("opens_with_cart"),
        _flag(is_quick_return).alias("quick_return"),
        _flag(has_abandoned_cart).alias("left_cart"),
        _flag(has_abandoned_cart & is_quick_return).alias("quick_return_to_cart"),
        log_historical_rate("first_purchase").alias("buying_rate"),
        log_historical_rate("first_cart").alias("carting_rate"),
    )
    return sessions.select(*SESSION, "first_purchase", features.alias("features"))


def weekly_return(
    events: DataFrame, cutoff: date, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Return the 7-day `returned` label and predicted `probability` for each user seen before `cutoff` (Seoul time).

    Trains on snapshots taken 1 to `training_weeks` weeks earlier, whose labels are known by the cutoff.
    """
    snapshot_dates = [
        cutoff - timedelta(weeks=weeks_ago) for weeks_ago in range(training_weeks + 1)
    ]
    days_ago = F.datediff("asked_on", "event_date")
    lookback_days = F.when(days_ago > 0, days_ago)
    snapshots = materialize(
        events.select("user_id", "event_date")
        .distinct()
        .repartition("user_id")
        .withColumn("asked_on", F.explode(F.lit(snapshot_dates)))
        .groupBy("user_id", "asked_on")
        .agg(
            F.max(days_ago.between(-6, 0)).alias("returned"),
            F.count(lookback_days).alias("active_days"),
            F.min(lookback_days).alias("days_away"),
            F.max(lookback_days).alias("days_known"),
            F.sum(F.exp(-lookback_days / DECAY_DAYS)).alias("recent_activity"),
        )
        .filter(F.col("active_days") > 0),
        "return-features",
    )
    features = [
        F.log("active_days"),
        F.log1p("recent_activity"),
        F.exp(-F.col("days_away") / DECAY_DAYS),
        F.exp(-F.col("days_known") / DECAY_DAYS),
        # Visits missed at the user's usual frequency distinguish churned users from infrequent ones.
        F.log1p(
            F.col("days_away")
            * F.col("active_days")
            / (F.col("days_known") - F.col("days_away") + 7)
        ),
    ]
    probability = fit_probability(
        snapshots.filter(F.col("asked_on") < cutoff), F.col("returned"), features
    )
    return snapshots.filter(F.col("asked_on") == cutoff).select(
        "user_id", "returned", probability.alias("probability")
    )
