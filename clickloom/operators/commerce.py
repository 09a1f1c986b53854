"""E-commerce metrics: conversion funnel, cart abandonment, purchase attribution and top products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import shop, times
from clickloom.functions.shop import (
    CART,
    PURCHASE,
    REMOVE_FROM_CART,
    VIEW,
    event_second_if_type,
)
from clickloom.operators.sessions import (
    SESSION,
    detailed_spans,
    link_spans,
    build_slot_spans,
)
from clickloom.operators.skew import top_per_group
from clickloom.operators.visits import session_start_week
from clickloom.operators.weekly import format_weekly_report, with_week
from clickloom.parameters import DEFAULT_GAP_MINUTES


def top_products(events: DataFrame, places: int = 10) -> DataFrame:
    """Return the top products by distinct users per week and department, breaking ties by ascending id."""
    product_stats = (
        with_week(events.filter(F.col("product_id").isNotNull()))
        .groupBy("week", shop.department().alias("department"), "product_id")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count("*").alias("events"),
            F.count_if(shop.is_event_type(PURCHASE)).alias("purchases"),
        )
    )
    return top_per_group(
        product_stats, ["week", "department"], [F.desc("users"), "product_id"], places
    ).select(
        times.week_label(),
        "department",
        "place",
        "product_id",
        "users",
        "events",
        "purchases",
    )


def funnel(events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Count sessions that viewed, then carted, then purchased, by start week. Steps may occur in the same second."""
    # A span has only two candidates for the session's first cart event after a view: its first, or its first after its own view.
    spans = build_slot_spans(
        events,
        gap_minutes,
        first_view=F.min(event_second_if_type(VIEW)),
        carts=F.collect_set(event_second_if_type(CART)),
        last_purchase=F.max(event_second_if_type(PURCHASE)),
    ).withColumns(
        {
            "first_cart": F.array_min("carts"),
            "cart_after_view": F.array_min(
                F.filter("carts", lambda second: second >= F.col("first_view"))
            ),
        }
    )
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("first_second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_prior_view = F.max("first_view").over(preceding_window) >= F.col(
        "session_start"
    )
    sessions = (
        link_spans(spans, gap_minutes)
        .withColumn(
            "cart",
            F.when(has_prior_view, F.col("first_cart")).otherwise(
                F.col("cart_after_view")
            ),
        )
        .groupBy(*SESSION)
        .agg(
            F.min("first_view").alias("view"),
            F.min("cart").alias("cart"),
            F.max("last_purchase").alias("purchase"),
        )
    )
    return format_weekly_report(
        sessions.groupBy(session_start_week())
        .agg(
            F.count("*").alias("sessions"),
            F.count("view").alias("viewed"),
            F.count("cart").alias("carted"),
            F.count_if(F.col("purchase") >= F.col("cart")).alias("purchased"),
        )
        .withColumn("conversion", F.try_divide("purchased", "viewed"))
    )


def abandoned(
    events: DataFrame,
    follow_up_seconds: int = times.WEEK,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Return products left in the cart at session end, with the next purchase time if within the follow-up window."""
    spans = detailed_spans(
        events.filter(shop.is_product_event(CART, PURCHASE, REMOVE_FROM_CART)),
        events,
        gap_minutes,
        by=["product_id"],
        carted=F.max(event_second_if_type(CART)),
        cleared=F.max(event_second_if_type(PURCHASE, REMOVE_FROM_CART)),
        purchased=F.min(event_second_if_type(PURCHASE)),
    )
    cart_activity = spans.groupBy(*SESSION, "product_id").agg(
        F.max("carted").alias("carted"),
        F.max("cleared").alias("cleared"),
        F.min("purchased").alias("purchased"),
    )
    latest_first_window = Window.partitionBy("user_id", "product_id").orderBy(
        F.desc("session_start")
    )
    next_purchase = F.min("purchased").over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_follow_up = F.col("bought") - F.col("carted") <= follow_up_seconds
    return (
        cart_activity.withColumn("bought", next_purchase)
        .filter(
            F.col("carted").isNotNull()
            & (F.col("cleared").isNull() | (F.col("cleared") < F.col("carted")))
        )
        .select(
            shop.session_key().alias("session_id"),
            "product_id",
            "user_id",
            times.seconds_to_ntz("carted").alias("carted_at_utc"),
            times.seconds_to_ntz(F.when(is_within_follow_up, F.col("bought"))).alias(
                "bought_at_utc"
            ),
        )
    )


def attribution(
    events: DataFrame,
    lookback_seconds: int = times.WEEK,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Count the user's views of the product in each purchase's lookback window, with their first and last session.

    To avoid joining purchases to views, time is bucketed into periods as long as the lookback. Each window
    is then a prefix of one period plus a suffix of the previous one, and both are running aggregates.
    """
    activity = _purchased_product_activity(events, gap_minutes)
    return (
        _lookback_parts(activity, lookback_seconds)
        .groupBy(*SESSION, "product_id", "event_second")
        .agg(
            F.sum("views").alias("view_count"),
            F.min("first_session").alias("first_session"),
            F.max("last_session").alias("last_session"),
        )
        .select(
            "user_id",
            "product_id",
            times.seconds_to_ntz("event_second").alias("purchased_at_utc"),
            shop.session_key().alias("session_id"),
            "view_count",
            shop.session_key("first_session").alias("first_session_id"),
            shop.session_key("last_session").alias("last_session_id"),
        )
    )


def _purchased_product_activity(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Return per-second `views`, a `bought` flag and the session for each user-product pair with a purchase."""
    purchased = (
        events.filter(shop.is_product_event(PURCHASE))
        .select("user_id", "product_id")
        .distinct()
    )
    matched = events.filter(shop.is_product_event(VIEW, PURCHASE)).join(
        purchased, ["user_id", "product_id"], "left_semi"
    )
    measures = {
        "views": F.count_if(shop.is_event_type(VIEW)),
        "bought": F.max(shop.is_event_type(PURCHASE)),
    }
    return detailed_spans(
        matched, events, gap_minutes, by=["product_id", "event_second"], **measures
    )


def _lookback_parts(activity: DataFrame, lookback_seconds: int) -> DataFrame:
    """Return two rows per purchase: `views`, `first_session` and `last_session` for each part of its lookback.

    The prefix runs from the start of the purchase's period up to the purchase. The suffix runs from a
    marker row, placed `lookback_seconds` before the purchase, to the end of that previous period.
    """
    is_marker = F.col("is_mark")
    effective_second = F.col("event_second") - F.when(
        is_marker, lookback_seconds
    ).otherwise(0)
    period_window = Window.partitionBy("user_id", "product_id", "period")
    views = F.when(is_marker, 0).otherwise(F.col("views"))
    view_session = F.when(views > 0, F.col("session_start"))

    def aggregate_over_part(agg_expr: Column) -> Column:
        prefix = agg_expr.over(period_window.orderBy("at"))
        suffix = agg_expr.over(period_window.orderBy(F.desc("at")))
        return F.when(is_marker, suffix).otherwise(prefix)

    return (
        activity.withColumn(
            "is_mark", F.explode(F.array_distinct(F.array(F.lit(False), "bought")))
        )
        .withColumns(
            {
                "at": effective_second,
                "period": times.period_number(effective_second, lookback_seconds),
            }
        )
        .select(
            *SESSION,
            "product_id",
            "event_second",
            "bought",
            aggregate_over_part(F.sum(views)).alias("views"),
            aggregate_over_part(F.min(view_session)).alias("first_session"),
            aggregate_over_part(F.max(view_session)).alias("last_session"),
        )
        .filter("bought")
    )
