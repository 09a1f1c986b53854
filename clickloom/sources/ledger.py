"""The run ledger: an append-only Parquet table with one row per run state transition."""

import logging
import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.runs import (
    FAILED,
    LOAD,
    RECOVERED,
    RUN_KEY,
    STARTED,
    SUCCESS,
    current_states,
    runs_in_state,
)
from clickloom.parameters import DayRange
from clickloom.schemas import LEDGER_SCHEMA, LOAD_OPTIONS_SCHEMA
from clickloom.sources.filesystem import SharedPath

log = logging.getLogger(__name__)

# The leading underscore hides the ledger from table readers, so it can be stored in the table directory.
LEDGER_FOLDER = "_jobs/ledger"

# Compaction threshold: at this many uncompacted appends, the next run copies them into a bundle that is read instead.
APPENDS_PER_BUNDLE = 200
BUNDLES_FOLDER = "_bundles"
BUNDLE_MANIFEST = "_appends.txt"

# The dates a run processes: a range, a list, or None if unspecified.
Days = DayRange | Sequence[date] | None


def to_ledger_rows(df: DataFrame) -> DataFrame:
    """Conform `df` to the ledger schema, filling missing columns with null."""
    columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in columns else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in LEDGER_SCHEMA
        )
    )


def _utc_now() -> Column:
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def _new_folder_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{secrets.token_hex(8)}"


class RunLedger:
    """A run ledger stored under `folder`. Multiple warehouses can share it, each with one writer at a time.

    A run that is still open when the next run for the same warehouse starts is assumed to have crashed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = SharedPath(spark, folder) / LEDGER_FOLDER

    def rows(self, warehouse: str | None = None) -> DataFrame:
        """Return the ledger rows for `warehouse`, or for all warehouses if it is None."""
        df = self._read(*self._bundles_and_loose_appends())
        return df if warehouse is None else df.filter(F.col("warehouse") == warehouse)

    def follow(self) -> DataFrame:
        """Return a streaming DataFrame of existing and new ledger rows."""
        self._path.make_folder()
        return self._spark.readStream.schema(LEDGER_SCHEMA).parquet(
            str(self._path), recursiveFileLookup=True
        )

    def states(self) -> DataFrame:
        """Return the current state of every run."""
        return current_states(self.rows())

    def append(self, df: DataFrame) -> None:
        """Append `df`, filling missing ledger columns with null. Existing rows are never modified."""
        # Writers to the same path share Spark's staging area, so each append uses its own directory.
        to_ledger_rows(df).write.parquet(str(self._path / _new_folder_name()))

    def recover(self, warehouse: str | None = None) -> DataFrame:
        """Mark the open runs of `warehouse`, or of all warehouses, as recovered, and return their new states."""
        now = _utc_now()
        self._mark_recovered(warehouse, now)
        return runs_in_state(self.rows(), RECOVERED).filter(F.col("ended_at") == now)

    def start(
        self,
        warehouse: str,
        days: Days,
        gap_minutes: int | None,
        inputs: Sequence[str],
        job: str = LOAD,
        options: Mapping[str, object] | None = None,
    ) -> str:
        """Recover the warehouse's crashed runs, record a new run with its parameters, and return its ID."""
        self._bundle_appends()
        self._mark_recovered(warehouse, _utc_now())
        run_id = f"{datetime.now(UTC).date()}_{secrets.token_hex(4)}"
        details = {
            "job": job,
            "session_gap_minutes": gap_minutes,
            "inputs": list(inputs),
        }
        if isinstance(days, DayRange):
            details |= {"start_date": days.first, "end_date": days.last}
        elif days:
            details["days"] = F.split(F.lit(",".join(map(str, days))), ",")
        if options:
            details["options"] = F.struct(
                *(F.lit(options[name]) for name in LOAD_OPTIONS_SCHEMA.names)
            )
        self._record(warehouse, run_id, STARTED, **details)
        return run_id

    def succeed(self, warehouse: str, run_id: str) -> None:
        """Record a success. The data is in place by now, so trouble with the ledger is only logged."""
        self._record_end(warehouse, run_id, SUCCESS)

    def fail(self, warehouse: str, run_id: str, error: BaseException) -> None:
        """Record a failure. Trouble with the ledger is only logged, so that it cannot hide `error`."""
        self._record_end(
            warehouse, run_id, FAILED, error_text=str(error) or type(error).__name__
        )

    @contextmanager
    def run(
        self,
        warehouse: str,
        days: Days,
        gap_minutes: int | None,
        inputs: Sequence[str],
        job: str = LOAD,
        options: Mapping[str, object] | None = None,
    ) -> Iterator[str]:
        """Track a `with` block as a single run. Exceptions are recorded and re-raised unchanged."""
        run_id = self.start(warehouse, days, gap_minutes, inputs, job, options)
        try:
            yield run_id
        except BaseException as error:
            self.fail(warehouse, run_id, error)
            raise
        self.succeed(warehouse, run_id)

    def _bundles_and_loose_appends(self) -> tuple[list[SharedPath], list[str]]:
        """Return the bundle paths and the directory names of uncompacted appends."""
        bundles = [
            manifest.parent
            for manifest in self._path.glob(f"{BUNDLES_FOLDER}/*/{BUNDLE_MANIFEST}")
        ]
        compacted = {
            name
            for bundle in bundles
            for name in (bundle / BUNDLE_MANIFEST).read().decode().splitlines()
        }
        return bundles, [
            name
            for name in self._path.names()
            if name not in compacted and not name.startswith(("_", "."))
        ]

    def _read(self, bundles: Sequence[SharedPath], appends: Sequence[str]) -> DataFrame:
        root = str(self._path)
        paths = [*map(str, bundles), *(f"{root}/{name}" for name in appends)]
        if not paths:
            return to_ledger_rows(self._spark.range(0))
        return self._spark.read.schema(LEDGER_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def _bundle_appends(self) -> None:
        """Compact committed appends into a bundle once they reach the threshold. The originals remain for `follow`.

        A bundle is visible only after its manifest is written, so a crash cannot hide rows. Concurrent
        compactions only produce duplicate rows, which all reports deduplicate.
        """
        _, uncompacted = self._bundles_and_loose_appends()
        committed = [
            name for name in uncompacted if (self._path / name / "_SUCCESS").exists()
        ]
        if len(committed) >= APPENDS_PER_BUNDLE:
            bundle = self._path / BUNDLES_FOLDER / _new_folder_name()
            self._read([], committed).hint("rebalance").write.parquet(str(bundle))
            (bundle / BUNDLE_MANIFEST).write("\n".join(committed).encode())

    def _mark_recovered(self, warehouse: str | None, now: Column) -> None:
        if not self._path.exists():
            return
        crashed_runs = runs_in_state(self.rows(warehouse), STARTED).select(*RUN_KEY)
        if count := crashed_runs.count():
            log.warning(
                "%d run(s) never ended and are now marked recovered; load their days again",
                count,
            )
            self.append(
                crashed_runs.withColumns({"state": F.lit(RECOVERED), "logged_at": now})
            )

    def _record_end(
        self, warehouse: str, run_id: str, state: str, **details: object
    ) -> None:
        try:
            self._record(warehouse, run_id, state, **details)
        except Exception:
            log.exception("cannot record that run %s ended as %s", run_id, state)

    def _record(
        self, warehouse: str, run_id: str, state: str, **details: object
    ) -> None:
        values = {
            "warehouse": warehouse,
            "run_id": run_id,
            "state": state,
            "logged_at": _utc_now(),
            **details,
        }
        single_row_df = self._spark.range(1, numPartitions=1)
        self.append(
            single_row_df.select(
                *(F.lit(value).alias(name) for name, value in values.items())
            )
        )
        log.info("run %s of %s: %s", run_id, warehouse, state)
