"""Match purchases to recent preceding cart events, regardless of arrival order or lateness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions import shop, times
from clickloom.functions.shop import CART, PURCHASE
from clickloom.operators.events import usable_events
from clickloom.sources.scratch import materialized_batch
from clickloom.streaming.change_table import ChangeTable
from clickloom.streaming.runtime import StreamConfig

MAX_WAIT_SECONDS = 1800

MATCH_COLUMNS = ("user_id", "product_id", "carted", "purchased")


def start_conversions(
    raw: DataFrame,
    folder: str,
    max_wait_seconds: int = MAX_WAIT_SECONDS,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Append each distinct cart-purchase pair for the same user and product that is 0 to `max_wait_seconds` apart.

    State holds the distinct cart and purchase times in seconds, keyed by user, product and a period of
    `max_wait_seconds`. Carts are replicated into the next period, so every match falls within one key,
    and the period length bounds the state per key even when events are redelivered. Each batch finds
    the matches for its updated keys and inserts those not yet stored, partitioned by purchase week.
    """
    if max_wait_seconds < 1:
        raise ValueError(
            f"the longest wait must be at least one second, not {max_wait_seconds}"
        )
    table = ChangeTable(raw.sparkSession, folder, MATCH_COLUMNS)

    def insert_new_matches(batch_df: DataFrame, batch_id: int) -> None:
        with materialized_batch(raw.sparkSession, batch_df) as matches:
            manifest = table.manifest_before(batch_id)
            partitions = (
                [row.part for row in matches.select("part").distinct().collect()]
                if manifest
                else []
            )
            new_matches = matches.join(
                table.changes_in(manifest, partitions), list(MATCH_COLUMNS), "left_anti"
            )
            table.add_changes(
                new_matches.withColumn("weight", F.lit(1).cast("long")),
                batch_id,
                manifest,
                partitions,
            )

    return table.fill(
        _match_carts_to_purchases(
            _event_seconds_by_period(raw, max_wait_seconds), max_wait_seconds
        ),
        pace,
        insert_new_matches,
    )


def _event_seconds_by_period(raw: DataFrame, period_seconds: int) -> DataFrame:
    """Collect distinct event times in seconds into `carts` and `purchases` per user, product and period."""
    period = times.period_number("event_second", period_seconds)
    periods = F.when(shop.is_event_type(CART), F.array(period, period + 1)).otherwise(
        F.array(period)
    )

    def collect_event_seconds(event_type: str) -> Column:
        return F.collect_set(
            F.when(shop.is_event_type(event_type), F.col("event_second"))
        )

    return (
        usable_events(raw.filter(shop.is_product_event(CART, PURCHASE)))
        .withColumn("period", F.explode(periods))
        .groupBy("user_id", "product_id", "period")
        .agg(
            collect_event_seconds(CART).alias("carts"),
            collect_event_seconds(PURCHASE).alias("purchases"),
        )
    )


def _match_carts_to_purchases(
    events_by_period: DataFrame, max_wait_seconds: int
) -> DataFrame:
    """Return the cart-purchase matches in each period, with the purchase week as the partition column `part`."""
    cart_second = F.col("carted")
    purchases_in_window = F.filter(
        "purchases",
        lambda second: second.between(cart_second, cart_second + max_wait_seconds),
    )
    return (
        events_by_period.withColumn("carted", F.explode("carts"))
        .withColumn("purchased", F.explode(purchases_in_window))
        .select(
            *MATCH_COLUMNS,
            times.period_number("purchased", times.WEEK).cast("string").alias("part"),
        )
    )


def read_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cart-purchase matches committed so far."""
    matches = ChangeTable(spark, folder, MATCH_COLUMNS).current()
    return matches.select(
        "user_id",
        "product_id",
        times.seconds_to_ntz("carted").alias("carted_at_utc"),
        times.seconds_to_ntz("purchased").alias("purchased_at_utc"),
        (F.col("purchased") - F.col("carted")).alias("wait_seconds"),
    )
