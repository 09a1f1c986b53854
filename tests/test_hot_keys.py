"""Skewed joins and windows, where one key may hold a third of the rows, must be split across partitions."""

from collections import Counter
from itertools import pairwise
from statistics import median

import pytest
from pyspark.sql import functions as F

from clickloom.models import product_vectors, recommendations
from clickloom.operators import baskets, identity, journeys, skew, walks

NUM_ROWS = 60_000
NUM_PARTITIONS = 16


@pytest.fixture
def cluster(spark):
    """Return a SparkSession that simulates cluster scale, with auto-broadcast off and kilobyte size thresholds."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": NUM_PARTITIONS,
        "files.maxPartitionBytes": "16k",
        "adaptive.forceOptimizeSkewedJoin": False,
        "adaptive.coalescePartitions.enabled": False,
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def create_skewed_events(spark):
    """Create sessions of three events each. A third of all events have token "hot", and a third have product 0."""
    return spark.range(NUM_ROWS, numPartitions=NUM_PARTITIONS).selectExpr(
        "id div 3 AS user_id",
        "id % 3 AS event_second",
        "if(id % 3 = 0, 0, id) AS product_id",
        "id % 50 AS category_id",
        "if(id % 3 = 0, 'hot', string(id div 6)) AS user_session",
    )


@pytest.mark.parametrize(
    ("module", "key", "compute"),
    [
        (identity, "token", identity.link_users),
        (
            baskets,
            "product_id",
            lambda df: baskets.carted_together(
                df.withColumn("event_type", F.lit("cart"))
            ),
        ),
        (product_vectors, "neighbour", product_vectors.learn_product_vectors),
        (walks, "source", walks.browse_rank),
        (recommendations, "product_id", recommendations.recommend),
    ],
)
def test_hot_key_join_partitions_stay_within_three_times_median_size(
    cluster, monkeypatch, module, key, compute
):
    partition_sizes = Counter()

    def measure_and_stop(df, lookup_df, keys, how="inner"):
        joined_df = skew.skew_join(df, lookup_df, keys, how)
        if keys == key:
            partition_sizes.update(
                joined_df.withColumn("task", F.spark_partition_id())
                .toArrow()["task"]
                .to_pylist()
            )
            raise InterruptedError
        return joined_df

    monkeypatch.setattr(module, "skew_join", measure_and_stop)
    with pytest.raises(InterruptedError):
        compute(create_skewed_events(cluster).withColumn("event_type", F.lit("view")))
    assert partition_sizes.total() >= NUM_ROWS / 2 and max(
        partition_sizes.values()
    ) <= 3 * median(partition_sizes.values())


@pytest.mark.parametrize("gap_minutes", [5, journeys.AS_STORED])
def test_burst_of_distinct_steps_in_one_second_is_paired_across_partitions(
    cluster, monkeypatch, gap_minutes
):
    monkeypatch.setattr(journeys, "ROWS_PER_BLOCK", 250)
    events_df = cluster.range(6_000).selectExpr(
        "0L AS user_id",
        "CASE WHEN id < 5 THEN id WHEN id < 5990 THEN 7 WHEN id < 5995 THEN 301 ELSE 900 END AS event_second",
        "if(id < 5995, 0L, 900L) AS session_start",
        "if(id % 7 = 0, NULL, id * 13 % 5000) AS product_id",
    )
    steps = sorted(
        {
            (row.session_start, row.event_second, row.product_id)
            for row in events_df.dropna().collect()
        }
    )
    sessions = [
        [product for session_start, _, product in steps if session_start == start]
        for start in (0, 900)
    ]

    pairs_df = journeys.consecutive_steps(events_df, F.col("product_id"), gap_minutes)
    actual = pairs_df.withColumn("task", F.spark_partition_id()).collect()

    assert Counter(row[:2] for row in actual) == Counter(
        pair for path in sessions for pair in pairwise([*path, None])
    )
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3
