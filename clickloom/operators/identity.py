"""Identity resolution: group user ids that share source session tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.shop import source_session_token
from clickloom.operators.skew import skew_join
from clickloom.sources.scratch import ScratchSpace


def link_users(raw: DataFrame) -> DataFrame:
    """Return each user's `group_id` (the smallest id transitively linked by shared tokens) and `group_size`."""
    token_users = (
        raw.select(source_session_token().alias("token"), "user_id").dropna().distinct()
    )
    token_stats = token_users.groupBy("token").agg(
        F.min("user_id").alias("low"), F.count("*").alias("holders")
    )
    # Linking each user to the token's smallest user id connects them all with one edge per user.
    edges = skew_join(token_users, token_stats.filter(F.col("holders") > 1), "token")
    members = connected_components(
        edges.select(F.col("user_id").alias("high"), "low")
    ).toDF("user_id", "group_id")
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    user_groups = skew_join(members, sizes, "group_id").unionByName(
        sizes.withColumn("user_id", F.col("group_id"))
    )
    return (
        raw.select("user_id")
        .dropna()
        .distinct()
        .join(user_groups, "user_id", "left")
        .withColumns(
            {
                "group_id": F.nvl("group_id", "user_id"),
                "group_size": F.nvl("group_size", F.lit(1)),
            }
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce `high`-`low` edges to one edge from each node to the smallest id in its connected component.

    Uses the large-star/small-star algorithm (Kiveris et al., 2014). The edge count never grows, and a
    chain of n nodes takes about log n iterations. Each iteration uses only min aggregations and joins,
    so high-degree nodes are combined map-side and split by adaptive query execution.
    """
    with ScratchSpace(edges.sparkSession, "links") as scratch:
        edges = scratch.store(_normalize_links(edges))
        while not _is_star_forest(edges):
            edges = scratch.store(
                _normalize_links(_small_star(_large_star(edges))), replacing=edges
            )
        return scratch.keep(edges)


def _normalize_links(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")
    )
    return ordered.filter(F.col("high") != F.col("low")).distinct()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, or to the node itself if it is smaller."""
    joined = skew_join(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _min_neighbours(edges, "high"), "high")
    return joined.select(
        F.explode(F.array("high", "low")).alias("high"), F.col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_high").alias("has_lower"), F.count("*").alias("neighbours")
    )
    return degrees.filter(
        (F.col("has_lower") == 1) & (F.col("neighbours") > 1)
    ).isEmpty()
