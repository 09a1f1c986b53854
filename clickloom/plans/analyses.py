"""Run an analysis over a date range of the stored table. Each is named after the built-in query that describes it.

Filtering the table by date first would misclassify returning users as new and truncate sessions. Instead, each
analysis declares an input filter (`reads`) and an output filter (`keeps`). Analyses that depend on history
return the same rows as a full-table run; the others use the range's events or its complete sessions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import times
from clickloom.models import (
    product_vectors,
    recommendations,
    robots,
    segments,
    session_gap,
)
from clickloom.operators import (
    baskets,
    commerce,
    engagement,
    estimates,
    journeys,
    pauses,
    sequences,
    visits,
    walks,
    weekly,
)
from clickloom.operators.events import stored_events
from clickloom.operators.sessions import AS_STORED, attach_sessions
from clickloom.operators.skew import with_row_index
from clickloom.parameters import DayRange

DayRangeFilter = Callable[[DayRange], Column]


def _no_filter(_: DayRange) -> Column:
    return F.lit(True)


def _in_day_range(days: DayRange, day: str = "event_date") -> Column:
    return F.col(day).cast("date").between(days.first, days.last)


def _in_range_with_week_lookback(days: DayRange) -> Column:
    # Look back one extra day to allow for a daylight saving time transition during that week.
    return F.col("event_date").between(days.first - timedelta(days=8), days.last)


def _from_range_start(days: DayRange) -> Column:
    return F.col("event_date") >= days.first


def _through_last_week(days: DayRange) -> Column:
    return times.week_start("event_date") <= days.last


def _session_starts_in_range(days: DayRange) -> Column:
    return _from_range_start(days) & times.seoul_date("session_start").between(
        days.first, days.last
    )


def _week_overlaps_range(days: DayRange, week: str = "week_start_kst") -> Column:
    return (
        F.col(week)
        .cast("date")
        .between(days.first - timedelta(days=days.first.weekday()), days.last)
    )


def _utc_time_in_range(days: DayRange, clock: str) -> Column:
    return times.seoul_date(times.epoch_second(clock)).between(days.first, days.last)


def _overlaps_range(days: DayRange) -> Column:
    return (F.col("first_date") <= days.last) & (F.col("last_date") >= days.first)


@dataclass(frozen=True)
class Analysis:
    compute: Callable[[DataFrame], DataFrame]
    reads: DayRangeFilter = _in_day_range
    keeps: DayRangeFilter = _no_filter


def _session_analysis(
    compute: Callable[..., DataFrame],
    input_filter: DayRangeFilter = _session_starts_in_range,
    output_filter: DayRangeFilter = _no_filter,
) -> Analysis:
    return Analysis(
        partial(compute, gap_minutes=AS_STORED), input_filter, output_filter
    )


RANGE_ANALYSES = {
    "abandoned_carts": _session_analysis(
        commerce.abandoned,
        _from_range_start,
        partial(_utc_time_in_range, clock="carted_at_utc"),
    ),
    "activity_streaks": Analysis(engagement.streaks, _no_filter, _overlaps_range),
    "approx_audience_overlap": Analysis(estimates.audience_overlap),
    "approx_pause_quantiles": Analysis(
        estimates.pause_quantiles, _through_last_week, _week_overlaps_range
    ),
    "frequent_department_sequences": _session_analysis(sequences.department_sequences),
    "learn_session_gap": Analysis(session_gap.fit_session_gap),
    "pause_histogram": Analysis(pauses.histogram),
    "peak_concurrent_sessions": _session_analysis(
        visits.concurrency, _no_filter, partial(_in_day_range, day="hour_kst")
    ),
    "product_browse_rank": _session_analysis(walks.browse_rank),
    "product_vectors_from_sessions": _session_analysis(
        product_vectors.learn_product_vectors
    ),
    "products_carted_together": _session_analysis(baskets.carted_together),
    "products_viewed_next": _session_analysis(journeys.viewed_next),
    "purchase_attribution": _session_analysis(
        commerce.attribution,
        _in_range_with_week_lookback,
        partial(_utc_time_in_range, clock="purchased_at_utc"),
    ),
    "purchase_chance_by_product": _session_analysis(walks.purchase_chance),
    "recommend_products": Analysis(recommendations.recommend),
    "robot_scores": _session_analysis(robots.score_robots),
    "session_funnel": _session_analysis(commerce.funnel),
    "session_gap_sweep": Analysis(pauses.gap_sweep),
    "session_summary": _session_analysis(visits.summarize_sessions),
    "sessions_across_midnight": _session_analysis(visits.multi_day_sessions),
    "source_session_agreement": _session_analysis(
        visits.token_agreement, _no_filter, _week_overlaps_range
    ),
    "top_session_paths": _session_analysis(journeys.common_paths),
    "user_profiles": _session_analysis(visits.profile_users),
    "user_segments": _session_analysis(segments.segment_users),
    "wau_by_segment": _session_analysis(
        weekly.weekly_activity_by_segment, _in_day_range
    ),
    "wau_without_robots": _session_analysis(
        weekly.weekly_activity_without_robots, _no_filter, _week_overlaps_range
    ),
    "weekly_active_days": Analysis(engagement.active_days_per_week),
    "weekly_growth_accounting": Analysis(
        engagement.growth_accounting, _through_last_week, _week_overlaps_range
    ),
    "weekly_retention": Analysis(
        engagement.retention,
        _no_filter,
        partial(_week_overlaps_range, week="cohort_week"),
    ),
    "weekly_session_lengths": _session_analysis(visits.session_lengths),
    "weekly_top_products": Analysis(commerce.top_products),
}

# These return a row for every day or hour in the range and apply their own date filters.
CALENDAR_ANALYSES = {
    "hourly_traffic_alerts": engagement.traffic_alerts,
    "rolling_active_users": engagement.rolling_users,
}

ANALYSES = sorted([*RANGE_ANALYSES, *CALENDAR_ANALYSES])


def analyze(
    table: DataFrame, name: str, days: DayRange, gap_minutes: int | None = AS_STORED
) -> DataFrame:
    """Run the analysis `name` over the date range `days`, using the stored sessions by default.

    If `gap_minutes` is set, the entire table is re-sessionized first.
    """
    events = stored_events(table)
    if name in CALENDAR_ANALYSES:
        return CALENDAR_ANALYSES[name](events, days)
    if name not in RANGE_ANALYSES:
        raise ValueError(f"there is no analysis named {name!r}")
    if gap_minutes is not AS_STORED:
        events = attach_sessions(with_row_index(events), gap_minutes)
    analysis = RANGE_ANALYSES[name]
    return analysis.compute(events.filter(analysis.reads(days))).filter(
        analysis.keeps(days)
    )
