"""Recommend products that are popular in the categories a user browses.

A user's next product is modelled as a mixture over product groups, identified by `shelf`: each category
the user has browsed, plus the full catalogue. Within a group, products are weighted by user count.

The ranking within a group is the same for all users, so a user's top unseen products have a rank of at
most `places` plus the number they have already seen in that group. Only those candidates are scored,
which gives the same result as scoring every user against the full catalogue.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.skew import (
    repeat_rows,
    running_total,
    skew_join,
    spread,
    top_per_group,
)
from clickloom.sources.scratch import materialize, materialize_and_measure

WHOLE_SHOP = "shop"

# Weight of the global popularity prior, equivalent to this many products in a user's history.
SHOP_WEIGHT = 2.0

# Most products tie at one or two users. Salt ties into this many buckets to avoid ranking them in a single task.
TIE_CHUNKS = 256


def recommend(history: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` products in `history` that each user has not yet seen, ranked by score.

    A user gets fewer only if there are not enough unseen products.
    """
    user_products = history.dropna(subset="product_id").groupBy("user_id", "product_id")
    interactions, history_metrics = materialize_and_measure(
        user_products.agg(F.min("category_id").alias("category")),
        "history",
        rows=F.count(F.lit(1)),
    )
    ranked_products = materialize(_rank_products_by_shelf(interactions), "shelves")
    ranked_interactions = skew_join(interactions, ranked_products, "product_id")
    max_rank = F.col("seen_there") + places
    interests, interest_metrics = materialize_and_measure(
        ranked_interactions.groupBy("user_id", "shelf").agg(
            F.count("*").alias("seen_there")
        ),
        "interests",
        candidates=F.sum(max_rank),
    )

    category_weight = F.when(F.col("shelf") == WHOLE_SHOP, 0).otherwise(
        F.col("seen_there") / F.col("shelf_users")
    )
    score = F.col("users") * (
        category_weight + SHOP_WEIGHT / max(history_metrics["rows"], 1)
    )
    # Candidates far outnumber products, so use a shuffle hash join to avoid sorting them, and aggregate in small tasks.
    unseen = (
        repeat_rows(interests, max_rank, "rank")
        .transform(skew_join, ranked_products.hint("shuffle_hash"), ["shelf", "rank"])
        .select("user_id", "product_id", score.alias("score"))
        .unionByName(interactions.drop("category"), allowMissingColumns=True)
        .transform(
            spread,
            "user_id",
            "product_id",
            row_count=(interest_metrics["candidates"] or 0) + history_metrics["rows"],
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"), F.max(F.col("score").isNull()).alias("seen")
        )
        .filter(~F.col("seen"))
    )
    recommendations = top_per_group(
        unseen, ["user_id"], [F.desc("score"), "product_id"], places
    )
    return recommendations.select("user_id", "place", "product_id", "score")


def _rank_products_by_shelf(interactions: DataFrame) -> DataFrame:
    """Return each product's `users` count and popularity `rank` per `shelf`, with the group total as `shelf_users`."""
    group_keys = F.array_compact(
        F.array(F.lit(WHOLE_SHOP), F.col("category").cast("string"))
    )
    popularity = (
        interactions.groupBy("product_id")
        .agg(F.count("*").alias("users"), F.min("category").alias("category"))
        .select("product_id", "users", F.explode(group_keys).alias("shelf"))
    )
    salted_sort_key = F.struct(
        -F.col("users"), F.pmod(F.xxhash64("product_id"), TIE_CHUNKS)
    )
    ranked = running_total(
        popularity, "rank", F.lit(1), ["shelf"], salted_sort_key, ["product_id"]
    )
    return skew_join(
        ranked,
        popularity.groupBy("shelf").agg(F.sum("users").alias("shelf_users")),
        "shelf",
    )
