"""Impact of late-arriving data (deliveries after the main export) on sessions and reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import times
from clickloom.functions.shop import session_key
from clickloom.operators.copies import find_duplicate_candidates
from clickloom.operators.events import EVENT_KEY_COLUMNS, usable_events
from clickloom.operators.sessions import SESSION, link_spans, build_slot_spans
from clickloom.operators.weekly import with_week
from clickloom.parameters import DEFAULT_GAP_MINUTES, gap_seconds

# Sentinel delivery number for the main export. It sorts before every 32-bit delivery_no.
MAIN_EXPORT_DELIVERY_NO = -(2**32)


def _tag_as_main_export(events: DataFrame) -> DataFrame:
    return events.withColumn("delivery_no", F.lit(MAIN_EXPORT_DELIVERY_NO))


def relink_spans(
    existing_spans: DataFrame,
    new_spans: DataFrame,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Resessionize spans that already have a `session_start` together with the spans of new events.

    Every span gets a recomputed `session_start`. `old_start` holds the previous value and is null for new spans.
    """
    old_spans = existing_spans.withColumnRenamed("session_start", "old_start")
    return link_spans(
        old_spans.unionByName(new_spans, allowMissingColumns=True), gap_minutes
    )


def session_changes(
    events: DataFrame, late_events: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Return the sessions in `events` that are merged, moved to an earlier start, or extended by `late_events`."""
    late_spans = build_slot_spans(late_events, gap_minutes)
    affected_user_spans = build_slot_spans(events, gap_minutes).join(
        late_spans, "user_id", "left_semi"
    )
    old_sessions = (
        link_spans(affected_user_spans, gap_minutes)
        .groupBy(*SESSION)
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
        )
    )
    new_session_window = Window.partitionBy(*SESSION)
    change_kind = (
        F.when(F.count("old_start").over(new_session_window) > 1, "merged")
        .when(F.col("session_start") < F.col("old_start"), "moved")
        .when(
            F.max("last_second").over(new_session_window) > F.col("last_second"),
            "extended",
        )
    )
    return (
        relink_spans(old_sessions, late_spans, gap_minutes)
        .select(
            session_key("old_start").alias("old_session_id"),
            session_key().alias("new_session_id"),
            "user_id",
            change_kind.alias("change_kind"),
        )
        .dropna()
    )


def summarize_lateness(export: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the event count, deduplicated new event count and maximum lateness per delivery and Seoul date."""
    delivered_events = usable_events(deliveries)
    group_keys = ["delivery_no", "event_date"]
    lateness_seconds = times.epoch_second_floor("delivered_at") - F.col("event_second")
    totals = delivered_events.groupBy(*group_keys).agg(
        F.count("*").alias("events"), F.max(lateness_seconds).alias("max_late_seconds")
    )
    duplicate_candidates = find_duplicate_candidates(
        usable_events(export), delivered_events, EVENT_KEY_COLUMNS, deliveries.count()
    )
    new_event_counts = (
        delivered_events.select(*EVENT_KEY_COLUMNS, "delivery_no")
        .unionByName(_tag_as_main_export(duplicate_candidates))
        .groupBy(*EVENT_KEY_COLUMNS)
        .agg(F.min("delivery_no").alias("delivery_no"))
        .groupBy("delivery_no", times.seoul_date("event_second").alias("event_date"))
        .agg(F.count("*").alias("new_events"))
    )
    return totals.join(new_event_counts, group_keys, "left").select(
        *group_keys,
        "events",
        F.nvl("new_events", F.lit(0)).alias("new_events"),
        "max_late_seconds"
    )


def weekly_restatements(
    export: DataFrame, deliveries: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Return the weekly user and session counts as of each delivery, with that delivery's deltas.

    All versions of the report are computed in one pass over the events, regardless of the number of deliveries.
    """
    columns = ["user_id", "event_second", "event_date", "delivery_no"]
    exported_events = _tag_as_main_export(usable_events(export)).select(*columns)
    events = exported_events.union(usable_events(deliveries).select(*columns))
    deltas = _weekly_count_deltas(with_week(events), gap_minutes)
    # Each delivery restates every week seen so far, so counts are forward-filled until the week's next change.
    week_window = Window.partitionBy("week").orderBy("changed_by")
    delivery_numbers = deliveries.agg(F.collect_set("delivery_no")).scalar()

    def is_effective_at(delivery_no: Column) -> Column:
        return (delivery_no >= F.col("changed_by")) & F.nvl(
            delivery_no < F.col("next_change"), F.lit(True)
        )

    def delta_for_delivery(column: str) -> Column:
        return (
            F.when(F.col("delivery_no") == F.col("changed_by"), F.col(column))
            .otherwise(0)
            .alias(column)
        )

    return (
        deltas.withColumns(
            {
                "wau_users": F.sum("users_change").over(week_window),
                "wau_sessions": F.sum("sessions_change").over(week_window),
                "next_change": F.lead("changed_by").over(week_window),
            }
        )
        .withColumn("deliveries", delivery_numbers)
        .withColumn("delivery_no", F.explode("deliveries"))
        .filter(is_effective_at(F.col("delivery_no")))
        .select(
            "delivery_no",
            times.week_label(),
            "wau_users",
            "wau_sessions",
            delta_for_delivery("users_change"),
            delta_for_delivery("sessions_change"),
        )
    )


def _weekly_count_deltas(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Compute `users_change` and `sessions_change` per week and delivery (`changed_by`).

    An active second starts a session if no other second of the same user and week precedes it by less
    than the session gap. It therefore adds one session when it is delivered and retracts it once such
    a predecessor has also arrived. Only the two endpoints of each span are needed to represent its events.
    """
    user_week_window = Window.partitionBy("user_id", "week").orderBy("second")
    bridged_by = F.min("delivery_no").over(
        user_week_window.rangeBetween(1 - gap_seconds(gap_minutes), -1)
    )
    preceded_by = F.min("delivery_no").over(
        user_week_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_endpoints = (
        build_slot_spans(events, gap_minutes, by=["week", "delivery_no"])
        .repartition("user_id", "week")
        .withColumn("second", F.explode(F.array("first_second", "last_second")))
        .groupBy("user_id", "week", "second")
        .agg(F.min("delivery_no").alias("delivery_no"))
        .select(
            "week",
            "delivery_no",
            bridged_by.alias("bridged_by"),
            preceded_by.alias("preceded_by"),
        )
    )

    def build_delta(delivery_no: Column, users: int, sessions: int) -> Column:
        return F.struct(
            delivery_no.alias("changed_by"),
            F.lit(users).alias("users"),
            F.lit(sessions).alias("sessions"),
        )

    def retraction_delivery_no(predecessor_column: str) -> Column:
        return F.when(
            F.col(predecessor_column).isNotNull(),
            F.greatest("delivery_no", predecessor_column),
        )

    # Likewise, each second adds one user, retracted once any earlier second of that user and week has arrived.
    deltas = F.array(
        build_delta(F.col("delivery_no"), 1, 1),
        build_delta(retraction_delivery_no("preceded_by"), -1, 0),
        build_delta(retraction_delivery_no("bridged_by"), 0, -1),
    )
    return (
        span_endpoints.select("week", F.inline(deltas))
        .filter(F.col("changed_by").isNotNull())
        .groupBy("week", "changed_by")
        .agg(
            F.sum("users").alias("users_change"),
            F.sum("sessions").alias("sessions_change"),
        )
    )
