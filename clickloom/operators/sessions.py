"""Sessionize each user's events, starting a new session when inactivity reaches the session gap.

A per-user window over raw events would send all of a bot's traffic to one task, so sessions are
computed on pre-aggregated data. Time is bucketed into *slots* the length of the gap. Events in the same
slot are less than the gap apart and share a session, so only a user's first and last timestamp in the
slot, a *span*, is needed. Spans come from a regular aggregation with a map-side combine, and a user
has at most 288 per day at a 5-minute gap, regardless of event volume. Only spans pass through the
per-user window.

Reports aggregate their measures per span and never revisit individual events. Jobs that need a session
on every event join the spans back on (user, slot), which distributes a heavy user across slots. A slot
that is itself skewed, for example by a large number of duplicates, is salted.

Output that will be partitioned by day can be sessionized with `by_day`. Spans are then shuffled to the tasks
that write each day, so the rows are shuffled once instead of once for the join and again for the write.

When the gap is `AS_STORED`, events keep their existing `session_start` and sessions are not recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions import times
from clickloom.functions.shop import session_key
from clickloom.operators.events import published_columns, stored_events, usable_events
from clickloom.operators.skew import replicate_for_salts, salt_hot_keys
from clickloom.parameters import DEFAULT_GAP_MINUTES, DayRange, gap_seconds

SESSION = ("user_id", "session_start")
SLOT = ("user_id", "slot")

AS_STORED = None

# Approximate maximum rows per bucket when `by_day` splits a day. Each bucket lands in a single partition.
ROWS_PER_PIECE = 1_000_000


def slot_minutes(gap_minutes: int | None) -> int:
    """Return the slot length in minutes. Stored sessions use one minute, which is safe for any gap."""
    return 1 if gap_minutes is AS_STORED else gap_minutes


def with_slot(
    rows: DataFrame, gap_minutes: int | None = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Add the `slot` that contains each row's `event_second`."""
    return rows.withColumn(
        "slot",
        times.period_number("event_second", gap_seconds(slot_minutes(gap_minutes))),
    )


def span_boundary_aggregates(gap_minutes: int | None) -> list[Column]:
    """Return the per-slot aggregate expressions required by `link_spans`."""
    bounds = [
        F.min("event_second").alias("first_second"),
        F.max("event_second").alias("last_second"),
    ]
    return (
        [*bounds, F.min("session_start").alias("session_start")]
        if gap_minutes is AS_STORED
        else bounds
    )


def build_slot_spans(
    events: DataFrame,
    gap_minutes: int | None = DEFAULT_GAP_MINUTES,
    by: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Return one row per user and slot with `first_second`, `last_second`, `events` and the named aggregates.

    `by` adds grouping columns, which must have low cardinality within a slot, such as day or week.
    """
    return (
        with_slot(events, gap_minutes)
        .groupBy(*SLOT, *by)
        .agg(
            *span_boundary_aggregates(gap_minutes),
            F.count("*").alias("events"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )


def existing_session_spans(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate sessionized events into one span per session, from `session_start` to its last event in the input."""
    return events.groupBy(*SESSION, *by).agg(
        F.min("session_start").alias("first_second"),
        F.max("event_second").alias("last_second"),
    )


def is_new_session(
    pause_seconds: Column, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> Column:
    """Return whether `pause_seconds` of inactivity starts a new session. Null indicates a user's first event."""
    return pause_seconds.isNull() | (pause_seconds >= gap_seconds(gap_minutes))


def link_spans(
    spans: DataFrame,
    gap_minutes: int | None = DEFAULT_GAP_MINUTES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each span's preceding inactivity (`pause_before`) and its `session_start`.

    A span is any interval from `first_second` to `last_second` known to fall within a single user
    session. Spans may overlap, so entire sessions can be linked with the slots of late-arriving events.
    `within` lists period columns, such as week, whose boundaries split sessions.
    """
    user_window = Window.partitionBy("user_id", *within).orderBy("first_second")
    max_prior_end = F.max("last_second").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_with_pause = spans.withColumn(
        "pause_before", F.col("first_second") - max_prior_end
    )
    if gap_minutes is AS_STORED:
        return spans_with_pause
    new_session_start = F.when(
        is_new_session(F.col("pause_before"), gap_minutes), F.col("first_second")
    )
    return spans_with_pause.withColumn(
        "session_start", F.max(new_session_start).over(user_window)
    )


def session_spans(
    events: DataFrame,
    gap_minutes: int | None = DEFAULT_GAP_MINUTES,
    by: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Build slot spans and assign their sessions. Grouping the result by user or session needs no extra shuffle."""
    return link_spans(
        build_slot_spans(events, gap_minutes, by, **measures), gap_minutes
    )


def merge_linked_spans(spans: DataFrame) -> DataFrame:
    """Merge linked spans into one row per session: `user_id`, `session_start`, `session_end` and `events`."""
    return spans.groupBy(*SESSION).agg(
        F.max("last_second").alias("session_end"), F.sum("events").alias("events")
    )


def find_sessions(
    events: DataFrame, gap_minutes: int | None = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Return one row per session: `user_id`, `session_start` and `session_end` as epoch seconds, and `events`."""
    return merge_linked_spans(session_spans(events, gap_minutes))


def detailed_spans(
    rows: DataFrame,
    events: DataFrame,
    gap_minutes: int | None,
    by: Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Build session spans for `rows`, a subset of `events`, allowing high-cardinality `by` columns.

    These spans bypass the per-user window and get their session from a join to the slots of all events.
    """
    if gap_minutes is AS_STORED:
        return build_slot_spans(rows, gap_minutes, by, **measures)
    session_starts = session_spans(events, gap_minutes).select(*SLOT, "session_start")
    return build_slot_spans(rows, gap_minutes, by, **measures).join(
        session_starts, list(SLOT)
    )


def attach_sessions(
    events: DataFrame,
    gap_minutes: int | None = DEFAULT_GAP_MINUTES,
    earlier: DataFrame | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Assign a `session_start` to every event, overwriting any existing value.

    `earlier` holds previously sessionized events. Sessions that continue from them keep their `session_start`.
    With `by_day`, newly sessionized events are returned clustered by `event_date`.
    """
    attach_fn = _attach_sessions_by_day if by_day else _join_sessions
    return (
        events
        if gap_minutes is AS_STORED
        else attach_fn(events, events, gap_minutes, earlier)
    )


def _link_with_prior_sessions(
    earlier: DataFrame | None, slots: DataFrame, gap_minutes: int
) -> DataFrame:
    if earlier is not None:
        slots = slots.unionByName(
            existing_session_spans(earlier).drop("session_start"),
            allowMissingColumns=True,
        )
    return link_spans(slots, gap_minutes)


def _join_sessions(
    rows: DataFrame, events: DataFrame, gap_minutes: int, earlier: DataFrame | None
) -> DataFrame:
    """Compute sessions from `events` and join them to `rows`, a separate read of the same events."""
    # Filter explicitly: the join would push this predicate down to only one of the two uses of `slots`, adding a scan.
    slots = build_slot_spans(events.filter(F.col("user_id").isNotNull()), gap_minutes)
    spans = _link_with_prior_sessions(earlier, slots, gap_minutes)
    session_starts = replicate_for_salts(spans, F.col("events")).select(
        *SLOT, "salt", "session_start"
    )
    salted_rows = salt_hot_keys(
        with_slot(rows.drop("session_start"), gap_minutes), SLOT, slots, F.col("events")
    )
    return salted_rows.join(session_starts, [*SLOT, "salt"], "left").drop(
        "slot", "salt"
    )


def _attach_sessions_by_day(
    rows: DataFrame, events: DataFrame, gap_minutes: int, earlier: DataFrame | None
) -> DataFrame:
    """Like `_join_sessions`, but in per-day buckets: sort each span before its rows and forward-fill the session start."""
    # Both predicates are always true. They give all uses of `slots` the same plan, so they share one scan and shuffle.
    has_keys = F.col("user_id").isNotNull() & F.col("event_date").isNotNull()
    slots = build_slot_spans(events.filter(has_keys), gap_minutes, by=["event_date"])
    daily_row_count = F.sum(
        F.when(F.col("first_second") <= F.col("last_second"), F.col("events"))
    )
    bucket_counts = F.broadcast(
        slots.groupBy("event_date").agg(
            F.ceil(daily_row_count / ROWS_PER_PIECE).alias("pieces")
        )
    )

    def assign_buckets(salted_df: DataFrame) -> DataFrame:
        # Co-locate eight consecutive slots, since a session compresses much better in one file than across several.
        bucket = F.pmod(
            F.hash("user_id", F.shiftright("slot", 3)).cast("long") + F.col("salt"),
            "pieces",
        )
        return (
            salted_df.join(bucket_counts, "event_date", "left")
            .withColumn("piece", bucket)
            .drop("slot", "salt", "pieces")
        )

    session_starts = replicate_for_salts(
        _link_with_prior_sessions(earlier, slots, gap_minutes), F.col("events")
    ).select(
        *SLOT,
        "salt",
        "event_date",
        F.col("first_second").alias("event_second"),
        F.col("session_start").alias("start"),
    )
    salted_rows = salt_hot_keys(
        with_slot(rows.drop("session_start"), gap_minutes),
        [*SLOT, "event_date"],
        slots,
        F.col("events"),
    )
    user_window = Window.partitionBy("event_date", "piece", "user_id").orderBy(
        "event_second", F.desc_nulls_last("start")
    )
    return (
        assign_buckets(
            salted_rows.unionByName(session_starts, allowMissingColumns=True)
        )
        .repartition("event_date", "piece")
        .withColumn(
            "session_start",
            F.max("start").over(user_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter(F.col("start").isNull())
        .drop("piece", "start")
    )


def to_session_table_rows(events: DataFrame) -> DataFrame:
    """Project sessionized events onto the session table's thirteen-column schema."""
    return events.select(
        *published_columns(),
        session_key().alias("session_id"),
        times.seoul_time("session_start").alias("session_start_kst"),
        "event_date",
    )


def sessionize(
    raw_events: DataFrame,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    strict: bool = False,
    earlier: DataFrame | None = None,
    days: DayRange | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Add UTC and Seoul timestamps, the Seoul date and a session to every usable source row.

    Inactivity of exactly the gap starts a new session. Session IDs are deterministic: they depend
    only on the user and the session's first second. With `strict`, an invalid timestamp fails the
    job. `earlier` holds session table rows whose sessions may continue into this input.
    `days` filters the output to a date range, but sessions are still computed over all rows.
    With `by_day`, the same rows are returned clustered by day, so they can be written without another shuffle.
    """
    gap_seconds(gap_minutes)
    prior_events = None if earlier is None else stored_events(earlier)
    attach_fn = _attach_sessions_by_day if by_day else _join_sessions
    # Apply `strict` only to the output rows. The slots have two consumers, so Spark would wrap their error in a generic one.
    return to_session_table_rows(
        attach_fn(
            usable_events(raw_events, strict, days),
            usable_events(raw_events),
            gap_minutes,
            prior_events,
        )
    )
