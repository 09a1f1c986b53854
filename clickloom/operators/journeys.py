"""Sequence analysis of actions and product views within sessions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import shop
from clickloom.operators.sessions import (
    AS_STORED,
    SESSION,
    SLOT,
    link_spans,
    build_slot_spans,
    span_boundary_aggregates,
    with_slot,
)
from clickloom.operators.skew import ROWS_PER_BLOCK, skew_join, top_per_group
from clickloom.parameters import DEFAULT_GAP_MINUTES
from clickloom.sources.scratch import materialize, materialize_and_measure

# Path actions, in tie-break order for events in the same second. Each has a unique initial.
PATH_ACTIONS = (shop.VIEW, shop.CART, shop.REMOVE_FROM_CART, shop.PURCHASE)

_PIECE = (*SLOT, "piece")


def consecutive_steps(
    events: DataFrame, step: Column, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Pair each `step` in a session with its `next_step`, which is null at the end of the session.

    `step` is null for events that only keep the session alive. Steps are ordered by time, then by
    value, and deduplicated within each second. They are first paired within a slot (or a bucket of a
    skewed slot), so only the first and last step of each are needed in the per-user window.
    """
    bucket_window = Window.partitionBy(*_PIECE).orderBy(
        F.col("step").isNull(), "event_second", "step"
    )
    key_columns = SESSION if gap_minutes is AS_STORED else ["user_id"]
    slotted_steps = with_slot(
        events.select(*key_columns, "event_second", step.alias("step")), gap_minutes
    )
    steps = _distinct_steps_with_buckets(slotted_steps).repartition(*_PIECE)
    within_bucket_pairs = steps.select(
        "step", F.lead("step").over(bucket_window).alias("next_step")
    ).dropna()

    timestamped_step = F.when(
        F.col("step").isNotNull(), F.struct("event_second", "step")
    )
    spans = steps.groupBy(*_PIECE).agg(
        *span_boundary_aggregates(gap_minutes),
        F.min(timestamped_step)["step"].alias("first_step"),
        F.max(timestamped_step)["step"].alias("step"),
    )
    user_window = Window.partitionBy("user_id").orderBy("first_second", "piece")
    next_in_same_session = F.lead("session_start").over(user_window) == F.col(
        "session_start"
    )
    cross_bucket_pairs = (
        link_spans(spans, gap_minutes)
        .filter(F.col("step").isNotNull())
        .select(
            "step",
            F.when(next_in_same_session, F.lead("first_step").over(user_window)).alias(
                "next_step"
            ),
        )
    )
    return within_bucket_pairs.union(cross_bucket_pairs)


def _distinct_steps_with_buckets(steps: DataFrame) -> DataFrame:
    """Deduplicate `steps` and add the bucket ID `piece`: a range partition ID for skewed slots, otherwise 0."""
    skewed_slot_counts = (
        steps.groupBy(*SLOT).count().filter(F.col("count") > ROWS_PER_BLOCK)
    )
    skewed_slots, metrics = materialize_and_measure(
        skewed_slot_counts, "crowded-slots", rows=F.sum("count")
    )
    distinct_steps = steps.distinct().withColumn("piece", F.lit(0))
    if not metrics["rows"]:
        return distinct_steps
    skewed_steps, unskewed_steps = (
        skew_join(distinct_steps, skewed_slots, SLOT, how) for how in ("semi", "anti")
    )
    partitioned = skewed_steps.repartitionByRange(
        math.ceil(metrics["rows"] / ROWS_PER_BLOCK), "user_id", "event_second", "step"
    )
    return unskewed_steps.unionByName(
        materialize(partitioned.withColumn("piece", F.spark_partition_id()), "bursts")
    )


def count_product_transitions(
    events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Count transitions (`moves`) between consecutive views of `product_id` and `next_product_id`.

    Views with no transition to another product get a null `next_product_id`, so every viewed product has a row.
    """
    steps = consecutive_steps(
        events, F.when(shop.is_event_type(shop.VIEW), F.col("product_id")), gap_minutes
    )
    return steps.groupBy(
        F.col("step").alias("product_id"),
        F.nullif("next_step", "step").alias("next_product_id"),
    ).agg(F.count("*").alias("moves"))


def viewed_next(
    events: DataFrame, places: int = 5, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Return the products most often viewed directly after each product, with their share of its transitions."""
    transitions = count_product_transitions(events, gap_minutes).dropna()
    totals = transitions.groupBy("product_id").agg(F.sum("moves").alias("all_moves"))
    return (
        top_per_group(
            transitions, ["product_id"], [F.desc("moves"), "next_product_id"], places
        )
        .join(totals, "product_id")
        .withColumn("move_share", F.col("moves") / F.col("all_moves"))
        .select("product_id", "place", "next_product_id", "moves", "move_share")
    )


def _concat_and_collapse_repeats(segments: Column) -> Column:
    return F.regexp_replace(
        F.array_join(F.sort_array(segments)["initials"], ""), r"(.)(?=\1)", ""
    )


def common_paths(
    events: DataFrame, places: int = 50, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Return the most common session paths, such as view>cart>purchase, with consecutive repeats collapsed.

    Paths are built per slot, with each action encoded as its initial. A slot holds at most four actions
    per second, so path length is bounded by session duration rather than event count.
    """
    rank = F.array_position(F.lit(list(PATH_ACTIONS)), F.col("event_type"))
    action = F.when(
        rank > 0,
        F.struct(
            "event_second", rank, F.substring("event_type", 1, 1).alias("initials")
        ),
    )
    spans = build_slot_spans(
        events,
        gap_minutes,
        initials=_concat_and_collapse_repeats(F.collect_set(action)),
    )
    path_counts = (
        link_spans(spans, gap_minutes)
        .groupBy(*SESSION)
        .agg(
            _concat_and_collapse_repeats(
                F.collect_list(F.struct("slot", "initials"))
            ).alias("initials")
        )
        .rollup("initials")
        .agg(F.count_if(F.col("initials") != "").alias("sessions"))
        .filter(F.col("sessions") > 0)
    )
    # The rollup's grand total sorts first, so the limit retains it. Initials sort in the same order as full paths.
    sort_order = [F.desc("sessions"), F.asc_nulls_first("initials")]
    rank_window = Window.orderBy(*sort_order)
    action_by_initial = F.create_map(
        *(F.lit(text) for name in PATH_ACTIONS for text in (name[0], name))
    )
    actions = F.transform(
        F.split("initials", ""), lambda initial: action_by_initial[initial]
    )
    return (
        path_counts.orderBy(*sort_order)
        .limit(places + 1)
        .select(
            (F.row_number().over(rank_window) - 1).alias("place"),
            F.array_join(actions, ">").alias("session_path"),
            "sessions",
            (F.col("sessions") / F.first("sessions").over(rank_window)).alias(
                "session_share"
            ),
        )
        .filter(F.col("place") > 0)
    )
