"""Market basket analysis: products carted or purchased in the same session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions import shop
from clickloom.operators.sessions import SESSION, detailed_spans
from clickloom.operators.skew import skew_join, spread
from clickloom.parameters import DEFAULT_GAP_MINUTES
from clickloom.sources.scratch import materialize

PRODUCTS_PER_BLOCK = 500


def carted_together(
    events: DataFrame,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    products_per_block: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift. Basket size is not capped.

    Enumerating every basket's pairs would let a single bot's basket dominate the job with pairs that
    occur nowhere else. Instead, each product is excluded from the largest basket that contains it (a
    prefix filter: Chaudhuri, Ganti and Kaushik, 2006). This undercounts a pair by at most one basket,
    so every pair with two or more is still found, and one lookup restores its exact count.
    """
    items = materialize(_basket_items(events, gap_minutes), "baskets")
    product_stats = items.groupBy("product_id").agg(
        F.count("*").alias("baskets"), F.max("basket").alias("largest")
    )
    candidates = skew_join(items, product_stats, "product_id").filter(
        F.col("basket") < F.col("largest")
    )

    def alias_product_stats(side: str) -> DataFrame:
        return product_stats.toDF(
            f"product_{side}", f"baskets_{side}", f"largest_{side}"
        )

    # A pair's only uncounted basket is the smaller of its products' largest baskets, if it contains the other product.
    other_product = F.when(
        F.col("largest_a") < F.col("largest_b"), F.col("product_b")
    ).otherwise(F.col("product_a"))
    total_baskets = items.agg(F.count_distinct("basket")).scalar()
    return (
        _count_pairs(candidates.select("basket", "product_id"), products_per_block)
        .transform(skew_join, alias_product_stats("a"), "product_a")
        .transform(skew_join, alias_product_stats("b"), "product_b")
        .withColumns(
            {"basket": F.least("largest_a", "largest_b"), "product_id": other_product}
        )
        .join(items.withColumn("restored", F.lit(1)), ["basket", "product_id"], "left")
        .withColumn("baskets", F.col("count") + F.nvl("restored", F.lit(0)))
        .filter(F.col("baskets") >= 2)
        .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b")
        .withColumn(
            "lift",
            F.col("baskets") / F.col("baskets_a") * total_baskets / F.col("baskets_b"),
        )
    )


def _basket_items(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Return each `product_id` carted or purchased in a session, with a `basket` key that sorts by basket size."""
    basket_events = events.filter(shop.is_product_event(shop.CART, shop.PURCHASE))
    items = (
        detailed_spans(basket_events, events, gap_minutes, by=["product_id"])
        .select(*SESSION, "product_id")
        .distinct()
    )
    basket_sizes = items.groupBy(*SESSION).agg(F.count("*").alias("size"))
    return skew_join(items, basket_sizes, SESSION).select(
        F.struct("size", *SESSION).alias("basket"), "product_id"
    )


def _count_pairs(items: DataFrame, products_per_block: int) -> DataFrame:
    """Return the `count` of baskets in `items` that contain each pair `product_a` < `product_b`.

    Large baskets are split into blocks, and each pair of blocks is processed independently by one task.
    """
    num_blocks = F.ceil(F.col("basket.size") / products_per_block)
    block_pair_key = ["basket", "low", "high"]
    replicated = (
        items.withColumn("block", F.pmod(F.xxhash64("product_id"), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    id_lists = [
        F.collect_list(F.when(F.col("block") == F.col(side), F.col("product_id")))
        for side in ("low", "high")
    ]
    return (
        spread(replicated, *block_pair_key)
        .groupBy(*block_pair_key)
        .agg(id_lists[0].alias("lows"), id_lists[1].alias("highs"))
        .withColumn("one", F.explode("lows"))
        .withColumn("another", F.explode("highs"))
        .filter((F.col("low") < F.col("high")) | (F.col("one") < F.col("another")))
        .groupBy(
            F.least("one", "another").alias("product_a"),
            F.greatest("one", "another").alias("product_b"),
        )
        .count()
    )
