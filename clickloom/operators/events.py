"""Normalize input rows into *events*: rows with a `user_id`, an `event_second` and an `event_date` in Seoul time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from clickloom.functions import times
from clickloom.parameters import DayRange
from clickloom.schemas import PASSTHROUGH_COLUMNS

# Deduplication key: two events are duplicates if they match on all of these columns.
EVENT_KEY_COLUMNS = ("event_second", *PASSTHROUGH_COLUMNS, "user_session")


def usable_events(
    raw: DataFrame, strict: bool = False, days: DayRange | None = None
) -> DataFrame:
    """Return the source rows with a `user_id` and a valid `event_time`, optionally filtered to `days`.

    With `strict`, a non-null but invalid time fails the job instead of dropping the row, regardless
    of its date. Otherwise, predicate pushdown skips the files and row groups outside `days`.
    """
    event_second = times.parse_event_time("event_time")
    has_user = F.col("user_id").isNotNull()
    if strict:
        parse_error = F.raise_error(
            F.format_string("event_time is not valid: '%s'", "event_time")
        )
        has_user = F.when(
            F.col("event_time").isNotNull() & event_second.isNull(), parse_error
        ).otherwise(has_user)
    elif days is not None:
        raw = raw.filter(
            times.date_pushdown_filter("event_time", days.first, days.last)
        )
    # Use a generator to parse once per row. Spark would re-evaluate a plain column in every time filter.
    events = _with_event_second_and_date(
        raw.filter(has_user), F.explode(F.array(event_second))
    ).filter("event_second IS NOT NULL")
    return filter_date_range(events, days)


def timestamped_events(df: DataFrame, time_column: str) -> DataFrame:
    """Convert any table with a `user_id` and a timestamp to events. Timestamps without a time zone are read as UTC."""
    data_type = df.schema[time_column].dataType
    if isinstance(data_type, TimestampNTZType):
        event_second = times.epoch_second_floor(time_column)
    elif isinstance(data_type, TimestampType):
        event_second = F.unix_seconds(time_column)
    else:
        raise ValueError(
            f"{time_column} must be a timestamp, not {data_type.simpleString()}"
        )
    return _with_event_second_and_date(
        df.dropna(subset=["user_id", time_column]), event_second
    )


def stored_events(table: DataFrame) -> DataFrame:
    """Convert session table rows to events, keeping each session's start in epoch seconds as `session_start`."""
    return table.select(
        times.epoch_second("event_time_utc").alias("event_second"),
        *PASSTHROUGH_COLUMNS,
        F.col("source_user_session").alias("user_session"),
        F.substring_index("session_id", "_", -1).cast("long").alias("session_start"),
        "event_date",
    )


def _with_event_second_and_date(df: DataFrame, event_second: Column) -> DataFrame:
    return df.withColumn("event_second", event_second).withColumn(
        "event_date", times.seoul_date("event_second")
    )


def published_columns() -> list[Column | str]:
    """Return an event's UTC and KST timestamps and source columns, named and ordered as in the stored tables."""
    return [
        times.seconds_to_ntz("event_second").alias("event_time_utc"),
        times.seoul_time("event_second").alias("event_time_kst"),
        *PASSTHROUGH_COLUMNS,
        F.col("user_session").alias("source_user_session"),
    ]


def filter_date_range(df: DataFrame, days: DayRange | None) -> DataFrame:
    """Return the rows whose `event_date` is within `days`, or all rows if `days` is None.

    Apply this after sessionization, so that sessions that began before the range keep their start time.
    """
    return (
        df
        if days is None
        else df.filter(F.col("event_date").between(days.first, days.last))
    )


def build_date_spine(spark: SparkSession, days: DayRange) -> DataFrame:
    """Return one `event_date` row for each day in the range."""
    day = F.date_add(F.lit(days.first), F.col("id").cast("int"))
    return spark.range(days.day_count, numPartitions=1).select(day.alias("event_date"))
