"""Random walks over the graph of shoppers' product-to-product transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import shop
from clickloom.operators.journeys import count_product_transitions, consecutive_steps
from clickloom.operators.skew import skew_join
from clickloom.parameters import DEFAULT_GAP_MINUTES
from clickloom.sources.scratch import ScratchSpace, materialize, materialize_and_measure


def propagate(
    edges: DataFrame,
    start: DataFrame,
    bias: DataFrame,
    steps: int,
    total: float | None = None,
) -> DataFrame:
    """Run `steps` iterations, setting each node's value to its bias plus the weighted sum over incoming edges.

    `edges` has `source`, `target` and `weight`; `start`, `bias` and the result have `node` and `value`.
    If `total` is set, any shortfall from it is redistributed uniformly across the nodes after each iteration.
    Each iteration is materialized in place of the previous one, which bounds recomputation after executor loss.
    """
    values, checkpoint = start, None
    with ScratchSpace(edges.sparkSession, "walk") as scratch:
        for _ in range(steps):
            # Avoid a broadcast join, which would collect every node's value on the driver in each iteration.
            edge_values = skew_join(
                edges,
                values.withColumnRenamed("node", "source").hint("shuffle_hash"),
                "source",
            )
            contributions = edge_values.select(
                F.col("target").alias("node"),
                (F.col("weight") * F.col("value")).alias("value"),
            )
            next_values = (
                contributions.unionByName(bias)
                .groupBy("node")
                .agg(F.sum("value").alias("value"))
            )
            checkpoint, metrics = scratch.store_and_measure(
                next_values, checkpoint, nodes=F.count("*"), held=F.sum("value")
            )
            residual_per_node = (
                (total - metrics["held"]) / metrics["nodes"]
                if total is not None and metrics["nodes"]
                else 0.0
            )
            values = checkpoint.withColumn("value", F.col("value") + residual_per_node)
        if checkpoint is not None:
            scratch.keep(checkpoint)
    return values


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize edges sorted by source and weight, so they compress much better in each iteration's shuffle."""
    return materialize(edges.orderBy("source", "weight", "target"), "edges")


def browse_rank(
    events: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Compute the PageRank `score` of every viewed product, using transitions as weighted edges. Scores sum to 1.

    Rank from dangling nodes (products with no outgoing transitions) and from damping is redistributed uniformly.
    Together they equal 1 minus the rank propagated along the edges, so one sum per iteration covers both.
    """
    transitions = materialize(count_product_transitions(events, gap_minutes), "moves")
    outgoing_count = F.sum(F.when(F.col("next_product_id").isNotNull(), F.col("moves")))
    products, metrics = materialize_and_measure(
        transitions.groupBy("product_id").agg(outgoing_count.alias("onward")),
        "products",
        count=F.count(F.lit(1)),
    )
    links = skew_join(transitions.dropna(), products, "product_id")
    edges = links.select(
        "product_id", "next_product_id", damping * F.col("moves") / F.col("onward")
    )
    nodes = products.select(F.col("product_id").alias("node"))
    initial_ranks, zero_bias = (
        nodes.withColumn("value", F.lit(value))
        for value in (1 / max(metrics["count"], 1), 0.0)
    )
    edges = _materialize_edges(edges.toDF("source", "target", "weight"))
    return propagate(edges, initial_ranks, zero_bias, iterations, total=1.0).toDF(
        "product_id", "score"
    )


def purchase_chance(
    events: DataFrame, steps: int = 20, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Compute the probability that a random walk from each viewed product reaches a purchase within `steps` steps.

    From a view, the walk follows the observed transitions: to another view, a purchase or an exit.
    """
    if steps < 1:
        raise ValueError(f"a walk needs at least one step, not {steps}")
    action = F.struct(shop.is_event_type(shop.PURCHASE).alias("buys"), "product_id")
    step = F.when(shop.is_product_event(shop.VIEW, shop.PURCHASE), action)
    next_is_purchase = F.col("next_step.buys")
    transitions = materialize(
        consecutive_steps(events, step, gap_minutes)
        .filter(~F.col("step.buys"))
        .groupBy(
            "step.product_id",
            F.when(~next_is_purchase, F.col("next_step.product_id")).alias(
                "next_product_id"
            ),
        )
        .agg(F.count("*").alias("taken"), F.count_if(next_is_purchase).alias("bought")),
        "steps",
    )
    view_counts = (
        events.filter(shop.is_product_event(shop.VIEW))
        .groupBy("product_id")
        .agg(F.count("*").alias("view_count"))
    )
    totals = transitions.groupBy("product_id").agg(
        F.sum("taken").alias("taken"), F.sum("bought").alias("bought")
    )
    products = materialize(totals.join(view_counts, "product_id"), "products")
    # Repeated views within the same second were deduplicated above; add each duplicate back as a self-loop.
    self_loops = products.select(
        "product_id",
        "product_id",
        (F.col("view_count") - F.col("taken")) / F.col("view_count"),
    )
    # Reverse the edges so probabilities propagate from the next product back to the previous one.
    edges = (
        skew_join(
            transitions.dropna(),
            products.select("product_id", "view_count"),
            "product_id",
        )
        .select("next_product_id", "product_id", F.col("taken") / F.col("view_count"))
        .union(self_loops)
        .toDF("source", "target", "weight")
    )
    one_step_probs = products.select(
        "product_id", F.col("bought") / F.col("view_count")
    ).toDF("node", "value")
    purchase_probs = propagate(
        _materialize_edges(edges), one_step_probs, one_step_probs, steps - 1
    ).toDF("product_id", "purchase_chance")
    return products.select("product_id", "view_count").join(
        purchase_probs.hint("shuffle_hash"), "product_id"
    )
