"""Column expressions that define the business logic for shop events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types, matched exactly as they appear in the export.
VIEW = "view"
CART = "cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"

UNKNOWN = "unknown"


def is_event_type(*event_types: str) -> Column:
    """Return whether the event has one of the given types."""
    return F.col("event_type").isin(*event_types)


def is_product_event(*event_types: str) -> Column:
    """Return whether the event has one of the given types and a non-null `product_id`."""
    return is_event_type(*event_types) & F.col("product_id").isNotNull()


def event_second_if_type(*event_types: str) -> Column:
    """Return `event_second` if the event has one of the given types, otherwise null."""
    return F.when(is_event_type(*event_types), F.col("event_second"))


def department() -> Column:
    """Return `category_code` up to its first dot, or 'unknown' if that is null or empty."""
    top_level = F.substring_index("category_code", ".", 1)
    return F.when(top_level != "", top_level).otherwise(UNKNOWN)


def revenue() -> Column:
    """Return the price of a purchase, or 0 for other events and for null, NaN and infinite prices."""
    return F.when(
        is_event_type(PURCHASE) & (F.abs("price") < float("inf")), F.col("price")
    ).otherwise(0.0)


def source_session_token() -> Column:
    """Return the source system's session token, or null if it is empty."""
    return F.when(F.col("user_session") != "", F.col("user_session"))


def session_key(start_column: str = "session_start") -> Column:
    """Build the session id as `<user_id>_<start time in epoch seconds>`. Null if the start time is null."""
    return F.concat(
        F.col("user_id").cast("string"), F.lit("_"), F.col(start_column).cast("string")
    )
