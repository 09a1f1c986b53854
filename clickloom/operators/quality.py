"""Data quality checks for loads: line validation, daily row count reconciliation and session audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import times
from clickloom.functions.shop import session_key
from clickloom.operators.events import timestamped_events
from clickloom.operators.sessions import detailed_spans
from clickloom.parameters import DEFAULT_GAP_MINUTES, DayRange
from clickloom.schemas import CSV_FIELD_OPTIONS, SOURCE_COLUMNS, SOURCE_SCHEMA

# Lines with these errors are dropped. Lines with other errors are loaded with missing fields.
DROP_REASONS = ("bad_time", "no_user")


def _has_text() -> Column:
    # The CSV reader skips lines that contain only spaces and control characters.
    return F.col("line_text").rlike(r"[^\x00-\x20]")


def find_header_lines(lines: DataFrame) -> DataFrame:
    """Return each file's `header_line_no`: its first non-blank line, regardless of content."""
    return (
        lines.filter(_has_text())
        .groupBy("file_path")
        .agg(F.min("line_no").alias("header_line_no"))
    )


def _parse_csv_line(schema_ddl: str) -> Column:
    """Parse a line as the CSV reader would, setting the corrupt record field `misfit` on a schema mismatch."""
    options = {**CSV_FIELD_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    return F.from_csv("line_text", f"{schema_ddl}, misfit STRING", options)


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that a load would drop or only partially parse, with the first applicable `reason`."""
    parsed_as_strings = _parse_csv_line(
        ", ".join(f"{name} STRING" for name in SOURCE_COLUMNS)
    )
    reason = (
        F.when(times.parse_event_time("event_time").isNull(), "bad_time")
        .when(F.col("user_id").isNull(), "no_user")
        .when(
            F.col("misfit").isNotNull(),
            F.nvl2(
                parsed_as_strings["misfit"], F.lit("field_count"), F.lit("bad_number")
            ),
        )
    )
    # Use a generator to parse each line once; a plain column expression would be duplicated in every condition.
    parsed_lines = lines.filter(_has_text()).select(
        "*", F.inline(F.array(_parse_csv_line(SOURCE_SCHEMA.toDDL())))
    )
    headers = find_header_lines(lines).withColumnRenamed("header_line_no", "line_no")
    return (
        parsed_lines.select("file_path", "line_no", "line_text", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .join(headers, ["file_path", "line_no"], "left_anti")
        .withColumn("dropped", F.col("reason").isin(*DROP_REASONS))
    )


def reconcile_row_counts(
    raw_events: DataFrame, table: DataFrame, days: DayRange
) -> DataFrame:
    """Count a load's input rows, dropped rows by reason, and rows stored in `table` per Seoul date.

    Rows without a valid timestamp are grouped under a null date. After a correct load, the last four
    counts sum to `input_rows`.
    """
    load_status = (
        F.when(F.col("event_date").isNull(), "bad_time")
        .when(F.col("anonymous"), "no_user")
        .when(~F.col("event_date").between(days.first, days.last), "out_of_range")
        .otherwise("loadable")
    )
    event_date = times.seoul_date(times.parse_event_time("event_time"))
    input_counts = raw_events.groupBy(
        event_date.alias("event_date"), F.col("user_id").isNull().alias("anonymous")
    ).count()
    stored_counts = (
        table.groupBy("event_date").count().withColumn("fate", F.lit("stored_rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    reported_statuses = ("bad_time", "no_user", "out_of_range", "stored_rows")
    return (
        input_counts.select("event_date", "count", load_status.alias("fate"))
        .unionByName(stored_counts)
        .groupBy("event_date")
        .agg(
            count_rows_where(F.col("fate") != "stored_rows").alias("input_rows"),
            *(
                count_rows_where(F.col("fate") == status).alias(status)
                for status in reported_statuses
            ),
        )
    )


def audit_sessions(
    table: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES
) -> DataFrame:
    """Count the rows and session IDs per stored date that would change if the whole table were resessionized.

    Stale rows come from loads that lacked the previous day's input or used a different gap. Sessions
    that began before the table's first day are also reported, since their first events are not stored.
    """
    events = timestamped_events(
        table.select("user_id", "event_time_utc", "session_id"), "event_time_utc"
    )
    is_stale = F.col("session_id") != session_key()
    return (
        detailed_spans(events, events, gap_minutes, by=["event_date", "session_id"])
        .groupBy("event_date")
        .agg(
            F.sum("events").alias("events"),
            F.sum(F.when(is_stale, F.col("events")).otherwise(0)).alias("stale_events"),
            F.count_distinct(F.when(is_stale, F.col("session_id"))).alias(
                "stale_sessions"
            ),
        )
    )
