"""Report weekly active users and sessions from the catalog table."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.weekly import weekly_activity_from_table
from clickloom.parameters import DayRange
from clickloom.plans.load import Load, Reader, run_load
from clickloom.sources.catalog import CatalogTable
from clickloom.sources.scratch import checkpoint

PREVIEW_ROWS = 200


def run_report(
    spark: SparkSession, table: CatalogTable, days: DayRange, show: bool = True
) -> DataFrame:
    """Count weekly users and sessions in a single scan limited to `days`. Print both reports if `show` is set."""
    if not isinstance(days, DayRange):
        raise ValueError(f"the range of days is required, but got {days!r}")
    report_df = weekly_activity_from_table(table.read(spark), days)
    if show:
        report_df = checkpoint(report_df).orderBy("week_start_kst")
        print_preview("Weekly active users", report_df.drop("wau_sessions"))
        print_preview("Weekly active sessions", report_df.drop("wau_users"))
    return report_df


def print_preview(title: str, report_df: DataFrame) -> None:
    """Print a report's first rows without truncating values."""
    print(title)
    report_df.show(PREVIEW_ROWS, truncate=False)


def load_then_report(
    spark: SparkSession, load: Load, read: Reader | None = None, show: bool = True
) -> DataFrame:
    """Run `load` and, only if it succeeds, report on the loaded date range."""
    run_load(spark, load, read)
    return run_report(spark, load.table, load.days, show)
