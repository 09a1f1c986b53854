"""The shop's tables, each stored at `<data_dir>/<name>.parquet`, and the period they cover.

shop_events: the main export, with one row per click.
late_events: late-arriving clicks. Many are duplicates of existing rows.
event_csv_lines: an archive of CSV export files, with one row per line.
run_ledger: one row per state transition of a load run.
run_markers: an archive of JSON marker files from other loaders, with one row per file.
load_requests: load parameters as submitted by an operator.
events: events from another application, with a separate schema.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickloom import schemas
from clickloom.operators.events import usable_events
from clickloom.parameters import DayRange
from clickloom.plans.load import Load
from clickloom.sources.catalog import CatalogTable
from clickloom.sources.exports import read_parquet_events
from clickloom.sources.lines import unpack_lines
from clickloom.sources.scratch import create_work_folder

REPORT_DAYS = DayRange("2019-10-01", "2019-11-30")
MONTHS = {
    "2019-10": DayRange("2019-10-01", "2019-10-31"),
    "2019-11": DayRange("2019-11-01", "2019-11-30"),
}

TABLE_SCHEMAS = {
    "shop_events": schemas.SOURCE_SCHEMA,
    "late_events": schemas.DELIVERY_SCHEMA,
    "event_csv_lines": schemas.LINE_SCHEMA,
    "run_ledger": schemas.LEDGER_SCHEMA,
    "run_markers": schemas.MARKER_SCHEMA,
    "load_requests": schemas.REQUEST_SCHEMA,
    "events": schemas.APP_EVENT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main export with the same reader that a load uses."""
    return read_parquet_events(spark, table_path(data_dir, "shop_events"))


def read_events(
    spark: SparkSession,
    data_dir: str,
    name: str = "shop_events",
    days: DayRange | None = None,
) -> DataFrame:
    """Read valid events from the main export, or from another table with the source columns."""
    return usable_events(read_table(spark, data_dir, name), days=days)


def unpack_export(spark: SparkSession, data_dir: str) -> tuple[str, list[str]]:
    """Extract the archived CSV files to a new directory; return its path and its monthly subdirectories."""
    root = f"{create_work_folder(spark, 'export')}/files"
    return root, unpack_lines(read_table(spark, data_dir, "event_csv_lines"), root)


def unique_catalog_table() -> CatalogTable:
    return CatalogTable(table=f"session_events_{uuid.uuid4().hex}")


def allocate_table(spark: SparkSession) -> tuple[str, CatalogTable]:
    """Allocate an empty directory and a unique catalog name for a session table."""
    return create_work_folder(spark, "table"), unique_catalog_table()


def build_initial_load(
    spark: SparkSession, inputs: list[str], input_format: str = "csv"
) -> Load:
    """Build a `Load` of the reporting period into a new table, with the ledger in the table's directory."""
    table_dir, table = allocate_table(spark)
    return Load(
        inputs,
        table_path=table_dir,
        ledger_path=table_dir,
        days=REPORT_DAYS,
        table=table,
        input_format=input_format,
    )


def build_initial_export_load(spark: SparkSession, data_dir: str) -> Load:
    """Build a `Load` of the main export using `build_initial_load`."""
    return build_initial_load(spark, [table_path(data_dir, "shop_events")], "parquet")
