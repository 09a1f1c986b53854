"""Cluster users by how often they visit, browse and buy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.visits import profile_users
from clickloom.parameters import DEFAULT_GAP_MINUTES
from clickloom.sources.scratch import materialize_and_measure

COUNT_COLUMNS = ("sessions", "events", "active_days", "purchases")
MAX_ITERATIONS = 40
TOLERANCE = 0.01


def segment_users(
    events: DataFrame,
    segments: int = 5,
    attempts: int = 2,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Return each user's four activity counts and a `segment` from k-means on the standardized log counts.

    K-means can converge to a poor local optimum, so it runs `attempts` times and the lowest-cost model is used.
    """
    profiles, moments = materialize_and_measure(
        profile_users(events, gap_minutes).select("user_id", *COUNT_COLUMNS),
        "profiles",
        **{f"mean_{name}": F.avg(F.log1p(name)) for name in COUNT_COLUMNS},
        **{f"sd_{name}": F.stddev_pop(F.log1p(name)) for name in COUNT_COLUMNS},
    )
    varying_columns = [
        name for name in COUNT_COLUMNS if (moments[f"sd_{name}"] or 0) > 1e-12
    ]
    if not varying_columns:
        return profiles.withColumn("segment", F.lit(0))
    z_scores = F.array(
        *(
            (F.log1p(name) - moments[f"mean_{name}"]) / moments[f"sd_{name}"]
            for name in varying_columns
        )
    )
    user_features = profiles.withColumn("features", array_to_vector(z_scores))
    k_means = KMeans(
        k=segments, maxIter=MAX_ITERATIONS, tol=TOLERANCE, predictionCol="segment"
    )
    models = (k_means.setSeed(seed).fit(user_features) for seed in range(attempts))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(user_features)
        .drop("features")
    )
