"""Run ledger reports: run states, reliability, overlapping runs and repairs of failed loads.

A run is keyed by (warehouse, run_id). Duplicate ledger rows count once and unknown states are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions import times
from clickloom.operators.skew import running_min, running_total, skew_join

STARTED, SUCCESS, FAILED, RECOVERED = STATES = (
    "started",
    "success",
    "failed",
    "recovered",
)

LOAD = "load"
MERGE = "merge"
RESESSIONIZE = "resessionize"
COMPACT = "compact"
EXPIRE = "expire"
ERASE = "erase"

RUN_KEY = ("warehouse", "run_id")
RUN_PARAMETER_COLUMNS = ("start_date", "end_date", "session_gap_minutes", "inputs")

MICROS_PER_SECOND = 1_000_000
RANKS_PER_BLOCK = 32


def _min_for_state(state: str, column: str = "logged_at") -> Column:
    return F.min(F.when(F.col("state") == state, F.col(column)))


def state_times() -> list[Column]:
    """Return aggregate expressions for a run's `started_at`, `success_at`, `failed_at` and `recovered_at`."""
    return [_min_for_state(state).alias(f"{state}_at") for state in STATES]


def run_records(ledger: DataFrame) -> DataFrame:
    """Return one row per run with its `job`, `state_times`, parameters, `error_text` and current `state`.

    A failure always takes precedence. A success only sets the state if the run was not already marked
    as crashed, because another run may have written the same days since. `finished_at` is the success
    timestamp, or null if that is unknown.
    """
    state = (
        F.when(F.col("failed_at").isNotNull(), FAILED)
        .when(F.col("success_at") == F.least("success_at", "recovered_at"), SUCCESS)
        .when(F.col("recovered_at").isNotNull(), RECOVERED)
        .otherwise(STARTED)
    )
    return (
        ledger.filter(F.col("state").isin(*STATES))
        .groupBy(*RUN_KEY)
        .agg(
            *state_times(),
            *(
                _min_for_state(STARTED, name).alias(name)
                for name in (*RUN_PARAMETER_COLUMNS, "days", "options")
            ),
            F.coalesce(_min_for_state(STARTED, "job"), F.lit(LOAD)).alias("job"),
            _min_for_state(FAILED, "error_text").alias("error_text"),
            F.when(
                ~_min_for_state(SUCCESS, "time_unknown").eqNullSafe(True),
                _min_for_state(SUCCESS),
            ).alias("finished_at"),
        )
        .withColumn("state", state)
    )


def current_states(ledger: DataFrame) -> DataFrame:
    """Return each run's current state, start and end times, load parameters, error and job."""
    ended_at = F.coalesce("failed_at", F.least("success_at", "recovered_at"))
    return run_records(ledger).select(
        *RUN_KEY,
        "state",
        "started_at",
        ended_at.alias("ended_at"),
        *RUN_PARAMETER_COLUMNS,
        "error_text",
        "job",
    )


def runs_in_state(ledger: DataFrame, state: str) -> DataFrame:
    """Return `current_states` filtered to the runs in `state`."""
    if state not in STATES:
        raise ValueError(f"the state must be one of {STATES}, not {state!r}")
    return current_states(ledger).filter(F.col("state") == state)


def count_runs_by_state(ledger: DataFrame) -> DataFrame:
    """Count runs per warehouse and current state, with the earliest and latest requested load dates."""
    return (
        run_records(ledger)
        .groupBy("warehouse", "state")
        .agg(
            F.count("*").alias("runs"),
            F.min("start_date").alias("first_date"),
            F.max("end_date").alias("last_date"),
        )
    )


def _micros_between(start_column: str, end_column: str) -> Column:
    return F.timestamp_diff("MICROSECOND", start_column, end_column)


def _epoch_minute(clock: str) -> Column:
    return times.period_number(times.epoch_second_floor(clock), 60)


def reliability(ledger: DataFrame) -> DataFrame:
    """Return each warehouse's run counts by state and exact median duration of successful loads, in seconds.

    Spark's built-in median would collect all of a warehouse's durations in one buffer. Instead,
    durations are ranked in one-second buckets and only the middle values are averaged.
    """
    duration_micros = F.when(
        (F.col("state") == SUCCESS) & (F.col("job") == LOAD),
        _micros_between("started_at", "finished_at"),
    )
    duration_counts = (
        run_records(ledger)
        .groupBy("warehouse", "state", duration_micros.alias("took"))
        .agg(F.count("*").alias("alike"))
    )

    def count_runs_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("alike")).otherwise(0))

    column_by_state = {
        SUCCESS: "success_runs",
        FAILED: "failed_runs",
        RECOVERED: "recovered_runs",
        STARTED: "open_runs",
    }
    run_counts = duration_counts.groupBy("warehouse").agg(
        F.sum("alike").alias("runs"),
        *(
            count_runs_where(F.col("state") == state).alias(name)
            for state, name in column_by_state.items()
        ),
        count_runs_where(F.col("took").isNotNull()).alias("timed"),
    )
    timed_run_count = F.when(F.col("took").isNotNull(), F.col("alike"))
    duration_bucket = F.nvl(times.period_number("took", MICROS_PER_SECOND), F.lit(0))
    ranked_durations = running_total(
        duration_counts,
        "rank",
        timed_run_count,
        ["warehouse"],
        duration_bucket,
        ["took"],
    )
    is_median_row = F.col("timed").between(
        2 * (F.col("rank") - F.col("alike")), 2 * F.col("rank")
    )
    return (
        skew_join(ranked_durations, run_counts, "warehouse")
        .groupBy("warehouse", "runs", *column_by_state.values())
        .agg(
            (F.avg(F.when(is_median_row, F.col("took"))) / MICROS_PER_SECOND).alias(
                "median_seconds"
            )
        )
    )


def overlaps(ledger: DataFrame) -> DataFrame:
    """Return pairs of concurrent runs on the same warehouse, with the number of load dates they share.

    A run lasts from its start to its first success or failure. With a warehouse's runs ranked by start
    time, a run overlaps each subsequent rank up to the last run that started before it ended. The join
    therefore scales with the number of overlaps, regardless of how many runs a warehouse has.
    """
    ranked_runs = _rank_by_start_time(run_records(ledger))

    def block_id(rank_column: str) -> Column:
        return F.floor(F.col(rank_column) / RANKS_PER_BLOCK)

    earlier_runs = ranked_runs.filter(F.col("rank_at_end") > F.col("rank")).withColumn(
        "block", F.explode(F.sequence(block_id("rank"), block_id("rank_at_end")))
    )
    later_runs = ranked_runs.select(
        "warehouse",
        block_id("rank").alias("block"),
        F.col("rank").alias("later_rank"),
        F.col("run").alias("later"),
    )
    return (
        earlier_runs.join(later_runs, ["warehouse", "block"])
        .filter(F.col("later_rank").between(F.col("rank") + 1, F.col("rank_at_end")))
        .select(
            "warehouse",
            F.least("run.run_id", "later.run_id").alias("run_a"),
            F.greatest("run.run_id", "later.run_id").alias("run_b"),
            F.col("later.started_at").alias("overlap_start"),
            F.least("run.ended_at", "later.ended_at").alias("overlap_end"),
            _count_overlapping_days(F.col("run"), F.col("later")).alias("shared_days"),
        )
    )


def _rank_by_start_time(runs: DataFrame) -> DataFrame:
    """Rank runs with a positive duration by start time within each warehouse.

    `rank_at_end` is the rank of the last run that started before this one ended.
    """
    completed_runs = runs.withColumn(
        "ended_at", F.least("success_at", "failed_at")
    ).filter("ended_at > started_at")
    run_endpoints = completed_runs.select(
        "warehouse",
        F.struct("run_id", "started_at", "ended_at", "start_date", "end_date").alias(
            "run"
        ),
        F.posexplode(F.array("ended_at", "started_at")).alias("starts", "moment"),
    )
    return (
        running_total(
            run_endpoints,
            "rank",
            F.col("starts"),
            ["warehouse"],
            _epoch_minute("moment"),
            ["moment", "starts", "run"],
        )
        .groupBy("warehouse", "run")
        .agg(F.min("rank").alias("rank"), F.max("rank").alias("rank_at_end"))
    )


def _count_overlapping_days(run_a: Column, run_b: Column) -> Column:
    """Count the days common to both runs' date ranges, returning 0 if any date is null."""
    start_dates, end_dates = (
        [run[field] for run in (run_a, run_b)] for field in ("start_date", "end_date")
    )
    shared_days = F.datediff(F.least(*end_dates), F.greatest(*start_dates)) + 1
    return (
        F.when(
            F.forall(F.array(*start_dates, *end_dates), F.isnotnull)
            & (shared_days > 0),
            shared_days,
        )
        .otherwise(0)
        .cast("long")
    )


def repairs(ledger: DataFrame) -> DataFrame:
    """Match each failed or crashed load to the first later successful load that covers its date range.

    There are far fewer distinct date ranges than runs, so containment is checked on distinct ranges.
    A running minimum in reverse chronological order then finds the next success for each failed range.
    """
    started_loads = run_records(ledger).filter(
        F.col("started_at").isNotNull() & (F.col("job") == LOAD)
    )
    failed_loads = started_loads.filter(F.col("state").isin(FAILED, RECOVERED)).select(
        *RUN_KEY,
        "state",
        "started_at",
        F.struct("start_date", "end_date").alias("broken_range"),
    )
    successful_loads = started_loads.filter(F.col("state") == SUCCESS)
    candidates = successful_loads.join(
        _containing_ranges(failed_loads, successful_loads),
        ["warehouse", "start_date", "end_date"],
    ).select(
        "warehouse",
        "broken_range",
        "started_at",
        F.struct("started_at", "run_id", "finished_at").alias("candidate"),
    )
    # On equal start times, sort failed runs before successes, since a repair must start strictly later.
    latest_first = [F.desc("started_at"), F.col("candidate").isNotNull()]
    timeline = running_min(
        failed_loads.unionByName(candidates, allowMissingColumns=True),
        "repair",
        F.col("candidate"),
        ["warehouse", "broken_range"],
        -_epoch_minute("started_at"),
        latest_first,
    )
    return timeline.filter(F.col("candidate").isNull()).select(
        *RUN_KEY,
        "state",
        F.col("repair.run_id").alias("repair_run_id"),
        (_micros_between("started_at", "repair.finished_at") / MICROS_PER_SECOND).alias(
            "repair_seconds"
        ),
    )


def _containing_ranges(
    failed_loads: DataFrame, successful_loads: DataFrame
) -> DataFrame:
    """Find the distinct successful date ranges that contain each `broken_range` by joining on its start date.

    A range logged with its dates reversed is joined on every day between them.
    """
    failed_start = F.col("broken_range.start_date")
    failed_end = F.col("broken_range.end_date")
    failed_range_days = (
        failed_loads.select("warehouse", "broken_range")
        .distinct()
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    F.unix_date(F.least(failed_start, failed_end)),
                    F.unix_date(failed_start),
                )
            ),
        )
    )
    successful_range_days = (
        successful_loads.select("warehouse", "start_date", "end_date")
        .distinct()
        .withColumn(
            "day",
            F.explode(F.sequence(F.unix_date("start_date"), F.unix_date("end_date"))),
        )
    )
    return (
        failed_range_days.join(successful_range_days, ["warehouse", "day"])
        .filter(
            (F.col("start_date") <= failed_start) & (F.col("end_date") >= failed_end)
        )
        .drop("day")
        .distinct()
    )
