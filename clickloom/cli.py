"""Command-line interface. Run `python -m clickloom COMMAND --help` for details on each job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.coverage import backfill_ranges, lineage
from clickloom.operators.estimates import estimate_users_per_period
from clickloom.operators.events import filter_date_range
from clickloom.operators.quality import audit_sessions
from clickloom.operators.runs import current_states, overlaps, reliability, repairs
from clickloom.parameters import DEFAULT_GAP_MINUTES, DayRange, parse_day
from clickloom.plans.analyses import ANALYSES, analyze
from clickloom.plans.backfill import run_backfill
from clickloom.plans.deliveries import merge_delivery
from clickloom.plans.load import READERS, Load, quarantine_invalid_lines, run_load
from clickloom.plans.maintenance import (
    ROWS_PER_FILE,
    compact,
    resessionize,
    restore_catalog,
)
from clickloom.plans.report import load_then_report, run_report
from clickloom.plans.retention import erase_users, expire_days, weekly_history
from clickloom.plans.sketches import read_daily_sketches, store_daily_sketches
from clickloom.plans.upkeep import MaintenanceJob
from clickloom.queries.index import all_queries, describe_queries
from clickloom.session import build_session
from clickloom.sources.catalog import DEFAULT_DATABASE, DEFAULT_TABLE, CatalogTable
from clickloom.sources.day_folder import leftovers, read_days
from clickloom.sources.exports import stream_csv_events
from clickloom.sources.filesystem import SharedPath
from clickloom.sources.ledger import RunLedger
from clickloom.sources.lines import read_lines
from clickloom.sources.markers import markers_to_ledger_rows, read_marker_files
from clickloom.streaming import active_users, alerts, conversions, ingest, sessions
from clickloom.streaming.runtime import StreamConfig

# A command validates its arguments and returns a job, so invalid arguments are rejected before Spark starts.
Job = Callable[[SparkSession], object]
Command = Callable[[argparse.Namespace], Job]
Option = Callable[[argparse.ArgumentParser], object]

COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}

LEDGER_REPORTS = {
    "states": current_states,
    "backfill": backfill_ranges,
    "lineage": lineage,
    "overlaps": overlaps,
    "reliability": reliability,
    "repairs": repairs,
}

# Maps each streaming job to the functions that start it and read its output.
STREAMS = {
    "events": (ingest.start_event_folder, ingest.read_event_folder),
    "sessions": (sessions.start_sessions, sessions.read_sessions),
    "weekly-users": (active_users.start_weekly_users, active_users.read_weekly_users),
    "conversions": (conversions.start_conversions, conversions.read_conversions),
}


def _option(name: str, help_text: str, **kwargs: object) -> Option:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def _command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        COMMANDS[name] = command, options
        return command

    return register


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(
            f"must be a whole number above 0, not {text!r}"
        )
    return int(text)


INPUT_OPTION = _option(
    "--input",
    "export files, folders or globs",
    nargs="+",
    required=True,
    metavar="PATH",
)
FORMAT_OPTION = _option(
    "--format", "the format of the input", choices=list(READERS), default="csv"
)
TABLE_PATH_OPTION = _option(
    "--table-path", "the folder of the session table", required=True
)
LEDGER_PATH_OPTION = _option(
    "--ledger-path", "the folder below which the ledger is kept", required=True
)
LEDGER_PATH_OVERRIDE_OPTION = _option(
    "--ledger-path",
    "the folder below which the ledger is kept (default: that of the table)",
)
STRICT_OPTION = _option(
    "--strict", "fail on an event time that is not valid", action="store_true"
)
CONTINUE_SESSIONS_OPTION = _option(
    "--continue-sessions",
    "carry on the stored sessions of the day before",
    action="store_true",
)
GAP_OPTION = _option(
    "--gap-minutes",
    "the shortest pause that ends a session",
    type=_parse_positive_int,
    default=DEFAULT_GAP_MINUTES,
)
GAP_OVERRIDE_OPTION = _option(
    "--gap-minutes",
    "the shortest pause that ends a session (default: the table's)",
    type=_parse_positive_int,
)
OUTPUT_OPTION = _option(
    "--output", "a new folder to write the result to (default: print it)"
)
STREAMING_OPTIONS = (
    _option(
        "--folder", "where the job keeps its results and its checkpoint", required=True
    ),
    _option(
        "--every",
        "keep running at this pace, such as '1 minute' (default: catch up, print and stop)",
    ),
    OUTPUT_OPTION,
)
TABLE_NAME_OPTIONS = (
    _option(
        "--database", "the table's database in the catalog", default=DEFAULT_DATABASE
    ),
    _option("--table", "the table's name in the catalog", default=DEFAULT_TABLE),
)
DATE_RANGE_OPTIONS = (
    _option("--first-day", "the first Seoul day", required=True, metavar="YYYY-MM-DD"),
    _option(
        "--last-day",
        "the last Seoul day, which is included",
        required=True,
        metavar="YYYY-MM-DD",
    ),
)


@_command(
    "load",
    INPUT_OPTION,
    FORMAT_OPTION,
    TABLE_PATH_OPTION,
    *TABLE_NAME_OPTIONS,
    *DATE_RANGE_OPTIONS,
    GAP_OPTION,
    LEDGER_PATH_OVERRIDE_OPTION,
    STRICT_OPTION,
    CONTINUE_SESSIONS_OPTION,
    _option(
        "--no-repair", "do not register new days in the catalog", action="store_true"
    ),
    _option(
        "--report",
        "print the weekly report once the load has succeeded",
        action="store_true",
    ),
)
def _load(args: argparse.Namespace) -> Job:
    """Load exports into the session table, overwriting the date partitions that receive rows."""
    load = Load(
        inputs=args.input,
        table_path=args.table_path,
        ledger_path=args.ledger_path or args.table_path,
        days=DayRange(args.first_day, args.last_day),
        table=CatalogTable(args.database, args.table),
        gap_minutes=args.gap_minutes,
        repair_partitions=not args.no_repair,
        strict=args.strict,
        continue_sessions=args.continue_sessions,
    )
    return partial(
        load_then_report if args.report else run_load,
        load=load,
        read=READERS[args.format],
    )


@_command(
    "backfill",
    TABLE_PATH_OPTION,
    LEDGER_PATH_OVERRIDE_OPTION,
    _option(
        "--format",
        "the input format of runs for which the ledger has none",
        choices=list(READERS),
    ),
    *TABLE_NAME_OPTIONS,
)
def _backfill(args: argparse.Namespace) -> Job:
    """Rerun failed or crashed loads with the inputs, options and table name recorded in the ledger."""
    fallback_options = {
        "input_format": args.format,
        "table": CatalogTable(args.database, args.table),
    }

    def backfill(spark: SparkSession) -> None:
        if missing_ranges := run_backfill(
            spark, args.table_path, args.ledger_path, **fallback_options
        ).still_to_load:
            raise SystemExit(
                "still to be loaded: "
                + ", ".join(f"{days.first} to {days.last}" for days in missing_ranges)
            )

    return backfill


@_command(
    "report",
    *TABLE_NAME_OPTIONS,
    *DATE_RANGE_OPTIONS,
    _option("--table-path", "the table's folder, if the catalog does not know it"),
)
def _report(args: argparse.Namespace) -> Job:
    """Print the weekly active users and sessions of a catalog table."""
    table = CatalogTable(args.database, args.table)
    date_range = DayRange(args.first_day, args.last_day)

    def report(spark: SparkSession) -> None:
        if args.table_path:
            restore_catalog(spark, table, args.table_path)
        run_report(spark, table, date_range)

    return report


@_command(
    "analyze",
    _option("name", "one of: %(choices)s", choices=ANALYSES, metavar="NAME"),
    TABLE_PATH_OPTION,
    *DATE_RANGE_OPTIONS,
    GAP_OVERRIDE_OPTION,
    OUTPUT_OPTION,
)
def _analyze(args: argparse.Namespace) -> Job:
    """Run an analysis, such as retention or funnel, over a date range of the table."""
    run_analysis = partial(
        analyze,
        days=DayRange(args.first_day, args.last_day),
        gap_minutes=args.gap_minutes,
    )
    return _make_output_job(
        args.name,
        lambda spark: run_analysis(read_days(spark, args.table_path), args.name),
        args.output,
    )


@_command(
    "sketch",
    TABLE_PATH_OPTION,
    *DATE_RANGE_OPTIONS,
    _option("--sketch-path", "the folder of the daily sketches", required=True),
    OUTPUT_OPTION,
)
def _sketch(args: argparse.Namespace) -> Job:
    """Store daily user sketches for a date range, and print estimated user counts for all periods with sketches."""
    date_range = DayRange(args.first_day, args.last_day)

    def estimate_users(spark: SparkSession) -> DataFrame:
        store_daily_sketches(
            filter_date_range(read_days(spark, args.table_path), date_range),
            args.sketch_path,
        )
        return estimate_users_per_period(read_daily_sketches(spark, args.sketch_path))

    return _make_output_job("estimated users", estimate_users, args.output)


@_command("restore", TABLE_PATH_OPTION, *TABLE_NAME_OPTIONS)
def _restore(args: argparse.Namespace) -> Job:
    """Register a table and all its date partitions in the catalog, using only its files."""
    return partial(
        restore_catalog,
        table=CatalogTable(args.database, args.table),
        table_path=args.table_path,
    )


@_command(
    "merge",
    INPUT_OPTION,
    FORMAT_OPTION,
    TABLE_PATH_OPTION,
    GAP_OVERRIDE_OPTION,
    LEDGER_PATH_OVERRIDE_OPTION,
)
def _merge(args: argparse.Namespace) -> Job:
    """Merge late-arriving data into the table, skipping redelivered rows and updating the affected sessions."""

    def merge(spark: SparkSession) -> None:
        raw_df = READERS[args.format](spark, args.input)
        merge_delivery(
            raw_df,
            args.table_path,
            args.gap_minutes,
            args.ledger_path,
            inputs=args.input,
        )

    return merge


@_command("resessionize", TABLE_PATH_OPTION, GAP_OPTION, LEDGER_PATH_OVERRIDE_OPTION)
def _resessionize(args: argparse.Namespace) -> Job:
    """Recompute the table's sessions with a different inactivity gap."""
    return lambda spark: resessionize(
        spark, args.table_path, args.gap_minutes, args.ledger_path
    )


@_command(
    "compact",
    TABLE_PATH_OPTION,
    _option(
        "--rows-per-file",
        "rows to aim for",
        type=_parse_positive_int,
        default=ROWS_PER_FILE,
    ),
    LEDGER_PATH_OVERRIDE_OPTION,
)
def _compact(args: argparse.Namespace) -> Job:
    """Compact date partitions that have more files than their row count requires."""
    return lambda spark: compact(
        spark, args.table_path, args.rows_per_file, args.ledger_path
    )


@_command(
    "expire",
    TABLE_PATH_OPTION,
    _option(
        "--keep-from",
        "the first Seoul day to keep",
        required=True,
        metavar="YYYY-MM-DD",
    ),
    LEDGER_PATH_OVERRIDE_OPTION,
)
def _expire(args: argparse.Namespace) -> Job:
    """Expire old date partitions, retaining a summary, and print the directories that are now safe to delete."""
    keep_from = parse_day(args.keep_from, "the first day to keep")
    return lambda spark: _print_paths(
        expire_days(spark, args.table_path, keep_from, args.ledger_path)
    )


@_command("history", TABLE_PATH_OPTION, OUTPUT_OPTION)
def _history(args: argparse.Namespace) -> Job:
    """Report exact user and session counts for every week, including weeks with expired partitions."""

    def compute_history(spark: SparkSession) -> DataFrame:
        return weekly_history(read_days(spark, args.table_path), args.table_path)

    return _make_output_job("history", compute_history, args.output)


@_command(
    "erase",
    TABLE_PATH_OPTION,
    _option(
        "--users",
        "text files with one user id on each line",
        nargs="+",
        required=True,
        metavar="PATH",
    ),
    LEDGER_PATH_OVERRIDE_OPTION,
)
def _erase(args: argparse.Namespace) -> Job:
    """Delete the listed users from the table, and print the directories you must delete to complete the erasure."""

    def erase(spark: SparkSession) -> None:
        users_df = spark.read.csv(args.users, schema="user_id bigint", mode="FAILFAST")
        _print_paths(erase_users(users_df, args.table_path, args.ledger_path))

    return erase


@_command("leftovers", TABLE_PATH_OPTION)
def _list_obsolete_paths(args: argparse.Namespace) -> Job:
    """Print the table's obsolete directories, such as expired partitions and copies left by failed rewrites."""
    return lambda spark: _print_paths(leftovers(spark, args.table_path))


@_command(
    "audit",
    TABLE_PATH_OPTION,
    GAP_OVERRIDE_OPTION,
    LEDGER_PATH_OVERRIDE_OPTION,
    OUTPUT_OPTION,
)
def _audit(args: argparse.Namespace) -> Job:
    """Count the rows per day whose session id differs from the one a full reload would assign."""

    def audit(spark: SparkSession) -> DataFrame:
        gap_minutes = args.gap_minutes or MaintenanceJob(
            spark, args.table_path, args.ledger_path
        ).gap_in_force(None)
        return audit_sessions(read_days(spark, args.table_path), gap_minutes)

    return _make_output_job("audit", audit, args.output)


@_command(
    "quarantine",
    INPUT_OPTION,
    _option("--output", "a new folder for the faulty lines", required=True),
)
def _quarantine(args: argparse.Namespace) -> Job:
    """Quarantine the CSV lines that a load would drop or corrupt, recording the file, line and reason for each."""
    return _make_output_job(
        "faulty lines",
        lambda spark: quarantine_invalid_lines(
            read_lines(spark, args.input), args.output
        ),
    )


@_command(
    "runs",
    LEDGER_PATH_OPTION,
    _option("--show", "what to tell", choices=list(LEDGER_REPORTS), default="states"),
    OUTPUT_OPTION,
)
def _runs(args: argparse.Namespace) -> Job:
    """Report on the runs in the ledger and the dates they loaded."""
    report = LEDGER_REPORTS[args.show]
    return _make_output_job(
        args.show,
        lambda spark: report(RunLedger(spark, args.ledger_path).rows()),
        args.output,
    )


@_command("recover", LEDGER_PATH_OPTION, OUTPUT_OPTION)
def _recover(args: argparse.Namespace) -> Job:
    """Mark all unfinished runs as crashed, and list the jobs to rerun."""
    return _make_output_job(
        "recovered runs",
        lambda spark: RunLedger(spark, args.ledger_path).recover(),
        args.output,
    )


@_command(
    "import-markers",
    _option("--warehouses", "a folder or glob with markers", required=True),
    LEDGER_PATH_OPTION,
)
def _import_markers(args: argparse.Namespace) -> Job:
    """Import run history from JSON marker files into a ledger."""

    def import_markers(spark: SparkSession) -> None:
        RunLedger(spark, args.ledger_path).append(
            markers_to_ledger_rows(read_marker_files(spark, args.warehouses))
        )

    return import_markers


@_command(
    "stream",
    _option("job", "what to keep current", choices=list(STREAMS)),
    _option("--inbox", "the folder in which CSV files land", required=True),
    *STREAMING_OPTIONS,
)
def _stream(args: argparse.Namespace) -> Job:
    """Stream CSV files from a landing directory, resuming from the last checkpoint."""
    start_query, read_output = STREAMS[args.job]

    def run_stream(spark: SparkSession) -> DataFrame:
        start_query(
            stream_csv_events(spark, args.inbox),
            args.folder,
            pace=StreamConfig(args.every),
        ).awaitTermination()
        return read_output(spark, args.folder)

    return _make_output_job(args.job, run_stream, args.output)


@_command("alerts", LEDGER_PATH_OPTION, *STREAMING_OPTIONS)
def _alerts(args: argparse.Namespace) -> Job:
    """Monitor a ledger, and raise an alert for each run that fails, crashes or stalls."""

    def run_stream(spark: SparkSession) -> DataFrame:
        ledger_df = RunLedger(spark, args.ledger_path).follow()
        alerts.start_run_alerts(
            ledger_df, args.folder, pace=StreamConfig(args.every)
        ).awaitTermination()
        return alerts.read_run_alerts(spark, args.folder)

    return _make_output_job("alerts", run_stream, args.output)


@_command(
    "query",
    _option(
        "name",
        "one of those that `clickloom --queries` lists",
        choices=list(all_queries()),
        metavar="NAME",
    ),
    _option("--data-dir", "the folder of the shop's Parquet tables", required=True),
    OUTPUT_OPTION,
)
def _query(args: argparse.Namespace) -> Job:
    """Run a built-in query over a directory of tables."""
    return _make_output_job(
        args.name,
        partial(all_queries()[args.name], data_dir=args.data_dir),
        args.output,
    )


def _make_output_job(
    title: str,
    build_result: Callable[[SparkSession], DataFrame],
    output_path: str | None = None,
) -> Job:
    """Return a job that writes the full result to `output_path` as Parquet, or prints it if no path is given."""
    if output_path:
        return lambda spark: build_result(spark).write.parquet(output_path)
    return lambda spark: _print_rows(title, build_result(spark))


def _print_rows(title: str, df: DataFrame) -> None:
    """Print every row, sorted by all columns from left to right. The driver holds only one partition at a time."""
    cells = (F.nvl(F.col(name).cast("string"), F.lit("NULL")) for name in df.columns)
    lines_df = df.orderBy(*df.columns).select(F.concat_ws(" | ", *cells))
    print(title, f"| {' | '.join(df.columns)} |", sep="\n")
    for (line,) in lines_df.toLocalIterator():
        print(f"| {line} |")


def _print_paths(paths: Sequence[SharedPath]) -> None:
    for path in paths:
        print(path)


class _ListQueries(argparse.Action):
    def __call__(self, parser: argparse.ArgumentParser, *_: object) -> None:
        print(describe_queries())
        parser.exit()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickloom", description="Clickstream sessions on PySpark."
    )
    parser.add_argument(
        "--master",
        help="where to run, such as local[8] (default: as spark-submit says)",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--queries",
        action=_ListQueries,
        nargs=0,
        help="list the ready-made queries and exit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (command, options) in COMMANDS.items():
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, allow_abbrev=False
        )
        subparser.set_defaults(make_job=command)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        job = args.make_job(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    spark_conf = {
        key: value
        for key, _, value in (setting.partition("=") for setting in args.conf)
    }
    job(build_session(f"clickloom {args.command}", args.master, spark_conf))


if __name__ == "__main__":
    main()
