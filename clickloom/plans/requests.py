"""Process a batch of load requests, continuing after rejected or failed ones."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickloom.parameters import DEFAULT_GAP_MINUTES, DayRange
from clickloom.plans.load import Load, run_load
from clickloom.sources.catalog import CatalogTable
from clickloom.sources.exports import read_csv_events
from clickloom.sources.filesystem import SharedPath
from clickloom.sources.scratch import create_small_dataframe

log = logging.getLogger(__name__)

OUTCOME_COLUMNS = (
    "request_id bigint, outcome string, written_rows bigint, "
    "visible_days bigint, visible_rows bigint, visible_sessions bigint"
)


def run_requests(
    requests_df: DataFrame,
    table_path: str,
    ledger_path: str,
    table: CatalogTable,
    resolve_path: Callable[[str], str] = str,
) -> DataFrame:
    """Run the requests in order against one table; return each outcome with the resulting catalog table counts.

    Requests with invalid parameters are 'rejected' and not recorded in the ledger. Other outcomes are
    'failed' or 'success'. `resolve_path` maps an input directory name to its path.
    """
    spark = requests_df.sparkSession
    table_counts = _catalog_table_counts(spark, table)
    outcomes = []
    for request in requests_df.orderBy("request_id").toLocalIterator():
        outcome, written_rows = "success", 0
        try:
            load = _request_to_load(
                request, table_path, ledger_path, table, resolve_path
            )
        except ValueError as validation_error:
            log.warning(
                "request %s is rejected: %s", request.request_id, validation_error
            )
            outcome = "rejected"
        else:
            try:
                written_rows = run_load(spark, load, _read_csv_folders).written_rows
            except Exception as error:
                log.error("request %s failed: %s", request.request_id, error)
                outcome = "failed"
            table_counts = _catalog_table_counts(spark, table)
        outcomes.append((request.request_id, outcome, written_rows, *table_counts))
    return create_small_dataframe(spark, outcomes, OUTCOME_COLUMNS)


def _request_to_load(
    request: Row,
    table_path: str,
    ledger_path: str,
    table: CatalogTable,
    resolve_path: Callable[[str], str],
) -> Load:
    return Load(
        inputs=[resolve_path(folder or "") for folder in request.inputs or []],
        table_path=table_path,
        ledger_path=ledger_path,
        days=DayRange(request.start_date, request.end_date),
        table=table,
        gap_minutes=(
            DEFAULT_GAP_MINUTES
            if request.session_gap_minutes is None
            else request.session_gap_minutes
        ),
        repair_partitions=request.repair_partitions is not False,
    )


def _read_csv_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    for folder in folders:
        if not SharedPath(spark, folder).holds_files():
            raise FileNotFoundError(f"the input folder {folder} has no file")
    return read_csv_events(spark, folders)


def _catalog_table_counts(
    spark: SparkSession, table: CatalogTable
) -> tuple[int, int, int]:
    """Count the days, rows and sessions visible through the catalog table."""
    if not table.exists(spark):
        return 0, 0, 0
    sessions = table.read(spark).groupBy("session_id")
    sessions = sessions.agg(
        F.collect_set("event_date").alias("days"), F.count("*").alias("rows")
    )
    day_count = F.size(F.array_distinct(F.flatten(F.collect_set("days"))))
    return tuple(
        sessions.agg(day_count, F.nvl(F.sum("rows"), F.lit(0)), F.count("*")).first()
    )
