"""Backfill the date ranges that the ledger shows were left incomplete by failed or crashed loads."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Row, SparkSession

from clickloom.operators.coverage import find_unfinished_loads
from clickloom.parameters import DayRange
from clickloom.plans.load import Load, LoadResult, run_load, warehouse_name
from clickloom.sources.catalog import CatalogTable
from clickloom.sources.ledger import RunLedger

log = logging.getLogger(__name__)


@dataclass
class BackfillResult:
    """The results of successful retries, and the error for each date range that still needs loading."""

    loaded: list[LoadResult] = field(default_factory=list)
    still_to_load: dict[DayRange, Exception] = field(default_factory=dict)


def run_backfill(
    spark: SparkSession,
    table_path: str,
    ledger_path: str | None = None,
    **fallback_options: object
) -> BackfillResult:
    """Retry each of the table's unfinished loads once, in date order, as a separate run with its original options.

    Days that have expired or been superseded by a later load are skipped. A failed retry does not stop
    the others. `fallback_options` supplies `Load` fields for runs with no options in the ledger, such as
    imported runs. The input format is never inferred: without one, the date range stays pending.
    """
    ledger_path = ledger_path or table_path
    result = BackfillResult()
    ledger_df = RunLedger(spark, ledger_path).rows(warehouse_name(spark, table_path))
    # A table's date ranges never overlap, so this collects at most one row per day.
    for pending in find_unfinished_loads(ledger_df).orderBy("first_date").collect():
        days = DayRange(pending.first_date, pending.last_date)
        options = {
            "input_format": None,
            "gap_minutes": pending.session_gap_minutes,
            **fallback_options,
        }
        try:
            load = Load(
                pending.inputs,
                table_path,
                ledger_path,
                days,
                **options | _parse_recorded_options(pending.options)
            )
            result.loaded.append(run_load(spark, load))
        except Exception as error:
            log.error(
                "the days from %s to %s are still to be loaded: %s",
                days.first,
                days.last,
                error,
            )
            result.still_to_load[days] = error
    return result


def _parse_recorded_options(options: Row | None) -> dict[str, object]:
    if options is None:
        return {}
    recorded = {
        name: value for name, value in options.asDict().items() if value is not None
    }
    return {
        "table": CatalogTable(recorded.pop("database"), recorded.pop("table")),
        **recorded,
    }
