"""Low-cost estimates for very large date ranges: audience and pause sketches, heavy hitters and user sampling.

Audiences are theta sketches. They are exact up to 16,384 users, with about 0.8 percent error beyond that.
They never exceed 128 KiB and depend only on the set of users, not on duplicates or row order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import shop, times
from clickloom.operators.pauses import find_pauses
from clickloom.operators.sessions import is_new_session, with_slot
from clickloom.operators.skew import repeat_rows, spread
from clickloom.operators.weekly import with_week
from clickloom.parameters import DEFAULT_GAP_MINUTES
from clickloom.sources.scratch import materialize_and_measure

SKETCH_SIZE_LOG2 = 14
MERGE_SHARDS = 64
DEPARTMENTS_PER_BLOCK = 32

PAUSE_PERCENT_POINTS = (25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 2_000


def sketch_users(rows: DataFrame, key: str, **counts: Column) -> DataFrame:
    """Aggregate user ids into a `users` theta sketch per `key`, along with any additional named `counts`.

    Each input task builds one sketch per key. The sketches are merged in two stages, so that no single
    task has to read them all on a large input.
    """
    return (
        rows.withColumn("shard", F.spark_partition_id() % MERGE_SHARDS)
        .groupBy(key, "shard")
        .agg(
            F.theta_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("users"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .groupBy(key)
        .agg(
            F.theta_union_agg("users", SKETCH_SIZE_LOG2).alias("users"),
            *(F.sum(name).alias(name) for name in counts),
        )
    )


def weekly_activity_estimate(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Estimate weekly users and sessions with a single shuffle of spans, without sorting or sessionizing.

    Each event is replicated to the next time slot, so each slot can determine independently whether
    its first event starts a session within the week. Those session starts are then counted.
    """
    is_current_slot = F.col("slots_ahead") == 0
    session_starts = (
        with_slot(with_week(events), gap_minutes)
        .withColumn("slots_ahead", F.explode(F.lit([0, 1])))
        .groupBy("week", "user_id", F.col("slot") + F.col("slots_ahead"))
        .agg(
            F.min(F.when(is_current_slot, F.col("event_second"))).alias("first_second"),
            F.max(F.when(~is_current_slot, F.col("event_second"))).alias(
                "previous_second"
            ),
        )
        .filter(F.col("first_second").isNotNull())
        .filter(
            is_new_session(
                F.col("first_second") - F.col("previous_second"), gap_minutes
            )
        )
    )
    return sketch_users(session_starts, "week", approx_sessions=F.count("*")).select(
        times.week_label(),
        F.theta_sketch_estimate("users").alias("approx_users"),
        "approx_sessions",
    )


def estimate_users_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time distinct users from `sketch_users` output keyed by `event_date`."""
    period_starts = {
        "day": F.col("event_date"),
        "week": times.week_start("event_date"),
        "month": F.trunc("event_date", "month"),
        "all": F.lit(None),
    }
    periods = F.create_map(
        *(
            part
            for kind, start in period_starts.items()
            for part in (F.lit(kind), start)
        )
    )
    return (
        daily_sketches.select(
            "event_date", "users", F.explode(periods).alias("period_kind", "start")
        )
        .groupBy("period_kind", "start")
        .agg(
            F.coalesce("start", F.min("event_date")).alias("period_start"),
            F.count("*").alias("active_days"),
            F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_SIZE_LOG2)).alias(
                "approx_users"
            ),
        )
        .drop("start")
    )


def audience_overlap(
    events: DataFrame, departments_per_block: int = DEPARTMENTS_PER_BLOCK
) -> DataFrame:
    """Estimate the union and intersection of users for each pair of departments, comparing only sketches.

    Departments are hashed into blocks, and each pair of blocks is processed independently by one task.
    Each sketch is therefore shuffled once per block pair rather than once per department pair.
    """
    sketches = sketch_users(
        events.withColumn("department", shop.department()), "department"
    )
    audiences, metrics = materialize_and_measure(
        sketches, "audiences", departments=F.count("*")
    )
    num_blocks = max(math.ceil(metrics["departments"] / departments_per_block), 1)
    replicated = (
        audiences.withColumn(
            "block", F.pmod(F.xxhash64("department"), F.lit(num_blocks))
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )

    def collect_sketches(side: str) -> Column:
        return F.collect_list(
            F.when(F.col("block") == F.col(side), F.struct("department", "users"))
        ).alias(f"{side}s")

    def estimate_overlap(left: Column, right: Column) -> Column:
        return F.struct(
            F.least(left.department, right.department).alias("department_a"),
            F.greatest(left.department, right.department).alias("department_b"),
            F.theta_sketch_estimate(
                F.theta_union(left.users, right.users, SKETCH_SIZE_LOG2)
            ).alias("approx_either"),
            F.theta_sketch_estimate(
                F.theta_intersection(left.users, right.users)
            ).alias("approx_both"),
        )

    def build_pairs(left: Column) -> Column:
        others = F.filter(
            "highs",
            lambda right: (F.col("low") < F.col("high"))
            | (left.department < right.department),
        )
        return F.transform(others, lambda right: estimate_overlap(left, right))

    return (
        spread(replicated, "low", "high")
        .groupBy("low", "high")
        .agg(collect_sketches("low"), collect_sketches("high"))
        .select(F.inline(F.flatten(F.transform("lows", build_pairs))))
        .withColumn("approx_both", F.least("approx_both", "approx_either"))
    )


def pause_quantiles(
    events: DataFrame, percent_points: Sequence[int] = PAUSE_PERCENT_POINTS
) -> DataFrame:
    """Return each week's exact pause count and approximate percentiles (observed values, within 0.05% rank error)."""
    pauses = with_week(find_pauses(events)).select(
        "week", "user_id", "seconds", "pauses"
    )
    single_pauses = pauses.filter(F.col("pauses") == 1)
    expanded_ties = repeat_rows(
        pauses.filter(F.col("pauses") > 1), F.col("pauses"), "tie"
    ).drop("tie")
    quantiles = F.percentile_approx(
        "seconds",
        [percentile / 100 for percentile in percent_points],
        QUANTILE_ACCURACY,
    )
    return (
        single_pauses.union(expanded_ties)
        .groupBy("week")
        .agg(
            F.count("*").alias("pauses"),
            F.map_from_arrays(F.lit(list(percent_points)), quantiles).alias("found"),
        )
        .select(
            times.week_label(),
            "pauses",
            F.explode("found").alias("percent_point", "approx_seconds"),
        )
        .select("week_start_kst", "percent_point", "pauses", "approx_seconds")
    )


def find_heavy_hitters(raw: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the user and product ids that account for at least 1 / `one_in` of the rows where that key is not null.

    The counts are actually exact: after the map-side combine they cost no more than a sketch would.
    """
    keys = F.create_map(F.lit("user"), "user_id", F.lit("product"), "product_id")
    non_null_keys = raw.select(F.explode(keys).alias("key_kind", "key_id")).dropna()
    is_user = F.col("key_kind") == "user"
    row_count = F.col("approx_rows")
    counts, totals = materialize_and_measure(
        non_null_keys.groupBy("key_kind", "key_id").agg(
            F.count("*").alias("approx_rows")
        ),
        "key-counts",
        users=F.sum(F.when(is_user, row_count)),
        products=F.sum(F.when(~is_user, row_count)),
    )
    return counts.filter(
        row_count * one_in
        >= F.when(is_user, totals["users"] or 0).otherwise(totals["products"] or 0)
    )


def sample_users(rows: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for about `fraction` of the users. Sampling is deterministic given `user_id` and `seed`."""
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    normalized_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "user_id"), 11
    ) / float(2**53)
    return rows.filter(normalized_hash < fraction)
