"""Load export files into date partitions of the session table and record the run in the ledger."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions import times
from clickloom.operators.quality import find_invalid_lines
from clickloom.operators.sessions import sessionize
from clickloom.parameters import (
    DEFAULT_GAP_MINUTES,
    DayRange,
    gap_seconds,
    normalize_input_paths,
    require_non_blank,
)
from clickloom.sources.catalog import CatalogTable
from clickloom.sources.day_folder import finish_rewrites, read_days, write_days
from clickloom.sources.exports import read_csv_events, read_parquet_events
from clickloom.sources.filesystem import SharedPath
from clickloom.sources.ledger import RunLedger

Reader = Callable[[SparkSession, Sequence[str]], DataFrame]

READERS: dict[str, Reader] = {"csv": read_csv_events, "parquet": read_parquet_events}


@dataclass(frozen=True)
class Load:
    """Load parameters, validated on construction so that an invalid load fails before any work starts.

    inputs: files, directories or globs.
    table_path: the session table's directory.
    ledger_path: the ledger's parent directory; may be the same as `table_path`.
    days: the dates to write, in Seoul time. Events on other dates are used only for sessionization.
    table: the table's name in the catalog.
    gap_minutes: the minimum inactivity gap that starts a new session.
    repair_partitions: whether to register new partitions in the catalog after writing.
    strict: whether an invalid event time fails the load instead of dropping the row.
    continue_sessions: whether to extend stored sessions that are still open at the start of `days`. If
        false, `inputs` must include the preceding days, or those sessions get a new ID at midnight.
    input_format: "csv" or "parquet".
    """

    inputs: Sequence[str]
    table_path: str
    ledger_path: str
    days: DayRange
    table: CatalogTable = CatalogTable()
    gap_minutes: int = DEFAULT_GAP_MINUTES
    repair_partitions: bool = True
    strict: bool = False
    continue_sessions: bool = False
    input_format: str = "csv"

    def __post_init__(self) -> None:
        object.__setattr__(self, "inputs", tuple(normalize_input_paths(self.inputs)))
        require_non_blank(self.table_path, "the table folder")
        require_non_blank(self.ledger_path, "the ledger folder")
        if not isinstance(self.days, DayRange):
            raise ValueError(f"the range of days is required, but got {self.days!r}")
        gap_seconds(self.gap_minutes)
        if self.input_format not in READERS:
            raise ValueError(
                f"the input format must be one of {list(READERS)}, not {self.input_format!r}"
            )

    @property
    def options(self) -> dict[str, object]:
        """The options recorded in the ledger alongside the date range, session gap and inputs."""
        option_names = (
            "input_format",
            "strict",
            "continue_sessions",
            "repair_partitions",
        )
        return {name: getattr(self, name) for name in option_names} | asdict(self.table)


@dataclass(frozen=True)
class LoadResult:
    run_id: str
    written_rows: int


def store_sessions(
    raw_df: DataFrame,
    table_path: str,
    days: DayRange | None = None,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
) -> int:
    """Sessionize all of `raw_df`, write `days` and return the row count, bypassing the ledger and catalog."""
    return write_days(
        sessionize(raw_df, gap_minutes, days=days, by_day=True),
        table_path,
        gathered=True,
    )


def warehouse_name(spark: SparkSession, table_path: str) -> str:
    """Return the normalized absolute path that identifies the table in the ledger."""
    return str(SharedPath(spark, table_path))


def run_load(spark: SparkSession, load: Load, read: Reader | None = None) -> LoadResult:
    """Run `load` and record it in the ledger. To recover from a failure or crash, rerun it or run a backfill.

    `read` overrides the reader for the input format. A backfill can only reuse readers listed in `READERS`.
    """
    read = read or READERS[load.input_format]
    options = load.options | {
        "input_format": {reader: name for name, reader in READERS.items()}.get(read)
    }
    ledger = RunLedger(spark, load.ledger_path)
    warehouse = warehouse_name(spark, load.table_path)
    with ledger.run(
        warehouse, load.days, load.gap_minutes, load.inputs, options=options
    ) as run_id:
        load.table.create_if_missing(spark, load.table_path)
        lookback_df = (
            _read_lookback_rows(spark, load) if load.continue_sessions else None
        )
        sessionized_df = sessionize(
            read(spark, load.inputs),
            load.gap_minutes,
            load.strict,
            lookback_df,
            load.days,
            by_day=True,
        )
        written_rows = write_days(sessionized_df, load.table_path, gathered=True)
        if load.repair_partitions:
            load.table.register_partitions(spark, load.table_path)
        else:
            load.table.refresh(spark)
    return LoadResult(run_id, written_rows)


def _read_lookback_rows(spark: SparkSession, load: Load) -> DataFrame:
    """Read stored rows less than one session gap before the load's first day, pruning all other partitions."""
    finish_rewrites(spark, load.table_path)
    lookback_start = F.lit(
        times.seoul_midnight(load.days.first) - gap_seconds(load.gap_minutes)
    )
    day = F.col("event_date")
    return read_days(spark, load.table_path).filter(
        (day >= times.seoul_date(lookback_start))
        & (day < load.days.first)
        & (F.col("event_time_utc") > times.seconds_to_ntz(lookback_start))
    )


def quarantine_invalid_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write export lines that a load would drop or corrupt to the new directory `folder`, and return them."""
    invalid_df = find_invalid_lines(lines_df)
    invalid_df.write.parquet(folder)
    return lines_df.sparkSession.read.schema(invalid_df.schema).parquet(folder)
