"""Learn product embeddings in which products browsed in similar contexts are close together.

Uses iterated random projection (Chen et al., 2019). Each embedding is initialized randomly, then
repeatedly replaced by the weighted mean for the products viewed immediately before and after it.
Unlike word2vec, this is deterministic and never holds the full embedding table in a single process.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.journeys import count_product_transitions
from clickloom.operators.skew import skew_join
from clickloom.parameters import DEFAULT_GAP_MINUTES
from clickloom.sources.scratch import ScratchSpace


def learn_product_vectors(
    events: DataFrame,
    dimensions: int = 32,
    passes: int = 3,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Return a unit-length `vector` for each viewed product, so that dot products give cosine similarity."""
    if dimensions < 1 or passes < 1:
        raise ValueError(
            f"dimensions and passes must be at least 1, not {dimensions} and {passes}"
        )
    dim_columns = [f"x{dim}" for dim in range(dimensions)]
    random_init = [
        f"signum(xxhash64(neighbour, '{dim}') | 1) AS {dim}" for dim in dim_columns
    ]
    weighted_means = [
        F.expr(f"sum(weight * {dim}) / sum(weight) AS {dim}") for dim in dim_columns
    ]
    global_means = {dim: F.avg(dim) for dim in dim_columns}
    with ScratchSpace(events.sparkSession, "vectors") as scratch:
        neighbours = scratch.store(
            _weighted_neighbours(count_product_transitions(events, gap_minutes))
        )
        neighbour_vectors, stored = neighbours.selectExpr("*", *random_init), None
        for _ in range(passes):
            averaged = neighbour_vectors.groupBy("product_id").agg(*weighted_means)
            stored, centroid = scratch.store_and_measure(
                averaged, stored, **global_means
            )
            # Subtract the centroid: averaging pulls all vectors towards it, and it has no product-specific signal.
            centred = (
                f"{dim} - ({centroid[dim] or 0.0:.17e}) AS {dim}" for dim in dim_columns
            )
            vectors = stored.selectExpr("product_id", *centred)
            neighbour_vectors = skew_join(
                neighbours,
                vectors.withColumnRenamed("product_id", "neighbour"),
                "neighbour",
            )
        scratch.keep(stored)
    # A zero vector cannot be normalized, so fall back to a unit vector with equal components.
    unit_vector = F.array(
        *(
            F.nvl(F.try_divide(dim, "length"), F.lit(dimensions**-0.5))
            for dim in dim_columns
        )
    )
    with_norms = vectors.withColumn(
        "length", F.sqrt(sum(F.col(dim) ** 2 for dim in dim_columns))
    )
    return with_norms.select("product_id", unit_vector.alias("vector"))


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two array columns."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _weighted_neighbours(transitions: DataFrame) -> DataFrame:
    """Return each product's `neighbour`s in both directions, including itself, with popular products down-weighted."""
    target_id = F.coalesce("next_product_id", "product_id")
    directions = F.array(
        F.struct(F.col("product_id"), target_id.alias("neighbour")),
        F.struct(target_id.alias("product_id"), F.col("product_id").alias("neighbour")),
    )
    bidirectional = transitions.select(F.inline(directions), "moves")
    edges = bidirectional.groupBy("product_id", "neighbour").agg(
        F.sum("moves").alias("moves")
    )
    weighted_degrees = edges.groupBy("neighbour").agg(F.sum("moves").alias("traffic"))
    weight = F.when(F.col("product_id") == F.col("neighbour"), 1).otherwise(
        F.col("moves")
    ) / F.sqrt("traffic")
    return skew_join(edges, weighted_degrees, "neighbour").select(
        "product_id", "neighbour", weight.alias("weight")
    )
