"""Shared ledger, session gap and catalog handling for jobs that modify a table in place."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.coverage import lineage
from clickloom.operators.runs import RESESSIONIZE, SUCCESS, run_records
from clickloom.parameters import DEFAULT_GAP_MINUTES, gap_seconds
from clickloom.plans.load import warehouse_name
from clickloom.sources.catalog import CatalogTable
from clickloom.sources.day_folder import finish_rewrites, list_stored_days
from clickloom.sources.filesystem import SharedPath
from clickloom.sources.ledger import Days, RunLedger


class SessionGapConflictError(ValueError):
    """Raised when a job would leave a table with sessions built using different gaps."""


class MaintenanceJob:
    """A maintenance job on the table at `table_path`.

    `ledger_path` defaults to the table's directory. `table` defaults to the catalog name used by the
    last successful load; if there is none, catalog updates are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        ledger_path: str | None = None,
        table: CatalogTable | None = None,
    ):
        if not SharedPath(spark, table_path).exists():
            raise FileNotFoundError(f"there is no table at {table_path}")
        self._spark = spark
        self._path = warehouse_name(spark, table_path)
        self._table = table
        self._ledger = RunLedger(spark, ledger_path or table_path)

    @cached_property
    def gaps_by_day(self) -> dict[date, int | None]:
        """The current session gap for each day that the ledger records as loaded."""
        return dict(
            lineage(self._ledger.rows(self._path))
            .select("event_date", "session_gap_minutes")
            .collect()
        )

    @property
    def first_requested_day(self) -> date | None:
        """The earliest day requested by any load, regardless of its outcome."""
        return self._history.first_day

    def gap_in_force(self, requested_gap: int | None) -> int:
        """Return the table's session gap. `requested_gap` must match it, and is used only if the ledger has none."""
        if requested_gap is not None:
            gap_seconds(requested_gap)
        if self._history.gap_change not in (None, SUCCESS):
            raise SessionGapConflictError(
                "the last change of the table's gap did not finish; resessionize the table first"
            )
        gaps = {
            self.gaps_by_day.get(day)
            for day in list_stored_days(self._spark, self._path) or self.gaps_by_day
        } - {None}
        if len(gaps) > 1:
            raise SessionGapConflictError(
                f"the table holds sessions of the gaps {sorted(gaps)}; resessionize it first"
            )
        gap = gaps.pop() if gaps else requested_gap or DEFAULT_GAP_MINUTES
        if requested_gap not in (None, gap):
            raise SessionGapConflictError(
                f"the table's gap is {gap} minutes, not {requested_gap}"
            )
        return gap

    @contextmanager
    def run(
        self,
        job_type: str,
        days: Days = None,
        gap_minutes: int | None = None,
        inputs: Sequence[str] = (),
    ) -> Iterator[None]:
        """Record a `with` block as a run, finishing pending rewrites before it and syncing the catalog after it."""
        recorded_options = None if self._table else self._history.options
        table = (
            CatalogTable(recorded_options.database, recorded_options.table)
            if recorded_options
            else self._table
        )
        with self._ledger.run(self._path, days, gap_minutes, inputs, job_type):
            if table:
                table.create_if_missing(self._spark, self._path)
            finish_rewrites(self._spark, self._path)
            yield
            if table:
                table.register_partitions(self._spark, self._path)

    @cached_property
    def _history(self) -> Row:
        is_successful_load = (F.col("state") == SUCCESS) & F.col("options").isNotNull()
        return (
            run_records(self._ledger.rows(self._path))
            .agg(
                F.max_by(
                    "options", F.when(is_successful_load, F.col("success_at"))
                ).alias("options"),
                F.max_by(
                    "state", F.when(F.col("job") == RESESSIONIZE, F.col("started_at"))
                ).alias("gap_change"),
                F.min("start_date").alias("first_day"),
            )
            .first()
        )
