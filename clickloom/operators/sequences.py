"""Sequential pattern mining over the departments visited in each session."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import shop
from clickloom.operators.sessions import SESSION, detailed_spans
from clickloom.operators.skew import skew_join, spread
from clickloom.parameters import DEFAULT_GAP_MINUTES
from clickloom.sources.scratch import materialize


def department_sequences(
    events: DataFrame,
    one_in: int = 1000,
    min_sessions: int = 10,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> DataFrame:
    """Find frequent sequential patterns of two to four departments.

    The minimum support is one in `one_in` sessions or `min_sessions`, whichever is greater. A session
    supports a pattern if it visits those departments at strictly increasing times. Adjacent departments
    in a pattern must differ, and 'unknown' is excluded.

    Sessions are never collected into a single row. Each transition a>b in a session only needs its
    earliest end and latest start: a.b.c is supported if a>b can end no later than b>c can start, and
    a.b.c.d if a>b can end before c>d can start. Every subpattern of a frequent pattern is also frequent
    (the Apriori property), so only frequent patterns are extended, and only with frequent transitions.
    """
    spans = materialize(_department_spans(events, gap_minutes), "department-spans")
    session_count = spans.select(*SESSION).distinct().count()
    min_support = max(min_sessions, math.ceil(session_count / one_in))
    transitions = _filter_by_min_support(
        materialize(_department_transitions(spans, min_support), "department-steps"),
        ["source", "target"],
        min_support,
    )

    def extend_patterns(
        patterns: DataFrame, last_column: str, new_column: str, time_condition: str
    ) -> DataFrame:
        extensions = transitions.drop("soonest_end").withColumnsRenamed(
            {"source": last_column, "target": new_column}
        )
        return (
            spread(patterns, *SESSION, last_column)
            .join(extensions, [*SESSION, last_column])
            .filter(time_condition)
            .drop("latest_begin")
        )

    pairs = transitions.drop("latest_begin").withColumnsRenamed(
        {"source": "a", "target": "b"}
    )
    triples = materialize(
        extend_patterns(pairs, "b", "c", "soonest_end <= latest_begin"),
        "department-threes",
    )
    quadruples = extend_patterns(
        _filter_by_min_support(triples, ["a", "b", "c"], min_support),
        "c",
        "d",
        "soonest_end < latest_begin",
    )
    departments = F.array_compact(F.array("a", "b", "c", "d"))
    return (
        quadruples.unionByName(triples, allowMissingColumns=True)
        .unionByName(pairs, allowMissingColumns=True)
        .groupBy("a", "b", "c", "d")
        .agg(F.count("*").alias("sessions"))
        .filter(F.col("sessions") >= min_support)
        .select(F.array_join(departments, "."), F.size(departments), "sessions")
        .toDF("pattern", "pattern_length", "sessions")
    )


def _department_spans(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Collect the distinct event `seconds` per session, slot and `department` (only a few hundred per slot)."""
    department_events = events.withColumn("department", shop.department())
    spans = detailed_spans(
        department_events,
        events,
        gap_minutes,
        by=["department"],
        seconds=F.collect_set("event_second"),
    )
    return spans.select(*SESSION, "department", "seconds")


def _department_transitions(spans: DataFrame, min_support: int) -> DataFrame:
    """Return each session's transitions from `source` to any later `target`, with `soonest_end` and `latest_begin`."""
    known_department_spans = spans.filter(F.col("department") != shop.UNKNOWN)
    visit_bounds = known_department_spans.groupBy(
        *SESSION, F.col("department").alias("other")
    ).agg(
        F.min(F.array_min("seconds")).alias("other_first"),
        F.max(F.array_max("seconds")).alias("other_last"),
    )
    earliest_end = F.array_min(
        F.filter("seconds", lambda second: second > F.col("other_first"))
    )
    latest_begin = F.array_max(
        F.filter("seconds", lambda second: second < F.col("other_last"))
    )

    def build_transition(
        source: str, target: str, end: Column, begin: Column
    ) -> Column:
        endpoints = (F.col(source).alias("source"), F.col(target).alias("target"))
        return F.struct(*endpoints, end.alias("end"), begin.alias("begin"))

    candidate_transitions = F.array(
        build_transition("other", "department", end=earliest_end, begin=F.lit(None)),
        build_transition("department", "other", end=F.lit(None), begin=latest_begin),
    )
    return (
        skew_join(
            known_department_spans,
            _filter_by_min_support(visit_bounds, ["other"], min_support),
            SESSION,
        )
        .filter(F.col("department") != F.col("other"))
        .select(*SESSION, F.inline(candidate_transitions))
        .groupBy(*SESSION, "source", "target")
        .agg(F.min("end").alias("soonest_end"), F.max("begin").alias("latest_begin"))
        .dropna()
    )


def _filter_by_min_support(
    session_patterns: DataFrame, keys: list[str], min_support: int
) -> DataFrame:
    frequent_patterns = (
        session_patterns.groupBy(*keys).count().filter(F.col("count") >= min_support)
    )
    return skew_join(session_patterns, frequent_patterns, keys, "left_semi")
