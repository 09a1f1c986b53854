"""Date coverage from the run ledger: which run loaded each day, and which days need a backfill."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.runs import (
    EXPIRE,
    LOAD,
    MERGE,
    RESESSIONIZE,
    SUCCESS,
    run_records,
)


def _latest_per_day(runs: DataFrame, **exprs: Column) -> DataFrame:
    """Return the number of `loads` and the maximum of each of `exprs` per warehouse and covered epoch `day`.

    Runs covering the same days are pre-aggregated, so a month that is reloaded hourly is exploded only once.
    """
    start_day = F.unix_date("start_date")
    end_day = F.unix_date("end_date")
    range_days = F.when(start_day <= end_day, F.sequence(start_day, end_day))
    return (
        runs.groupBy("warehouse", "start_date", "end_date", "days")
        .agg(
            F.count_if(F.col("job") == LOAD).alias("loads"),
            *(F.max(expr).alias(name) for name, expr in exprs.items())
        )
        .withColumn(
            "day",
            F.explode(
                F.coalesce(
                    F.transform("days", lambda day: F.unix_date(day)), range_days
                )
            ),
        )
        .groupBy("warehouse", "day")
        .agg(
            F.sum("loads").alias("loads"), *(F.max(name).alias(name) for name in exprs)
        )
    )


def _loads_and_expiries(ledger: DataFrame) -> DataFrame:
    """Return the runs that determine whether a day needs loading. An expiry counts as successful once started."""
    state = F.when(F.col("job") == EXPIRE, SUCCESS).otherwise(F.col("state"))
    return (
        run_records(ledger)
        .filter(F.col("job").isin(LOAD, EXPIRE))
        .withColumn("state", state)
    )


def backfill_ranges(ledger: DataFrame) -> DataFrame:
    """Return the date ranges that no load covers, or whose most recently started load did not succeed.

    Only days between a warehouse's first and last covered day are considered.
    """
    daily_runs = _latest_per_day(
        _loads_and_expiries(ledger), run=F.struct("started_at", "run_id", "state")
    )
    day_window = Window.partitionBy("warehouse").orderBy("day")
    success_flag = (F.col("run.state") == SUCCESS).cast("int")
    # Each row represents a covered day and the uncovered days after it; a successful day starts a new range.
    missing_ranges = daily_runs.select(
        "warehouse",
        F.sum(success_flag).over(day_window).alias("stretch"),
        (F.col("day") + success_flag).alias("first_day"),
        F.coalesce(F.lead("day").over(day_window) - 1, "day").alias("last_day"),
    ).filter(F.col("first_day") <= F.col("last_day"))
    return (
        missing_ranges.groupBy("warehouse", "stretch")
        .agg(
            F.date_from_unix_date(F.min("first_day")).alias("first_date"),
            F.date_from_unix_date(F.max("last_day")).alias("last_date"),
            (F.max("last_day") - F.min("first_day") + 1)
            .cast("long")
            .alias("day_count"),
        )
        .drop("stretch")
    )


def find_unfinished_loads(ledger: DataFrame) -> DataFrame:
    """Return the date ranges of each unsuccessful load that no later load has superseded.

    Each range includes the run's session gap, inputs and options, which is all that a retry needs.
    """
    run = F.struct(
        "started_at", "run_id", "state", "session_gap_minutes", "inputs", "options"
    )
    row_number = F.row_number().over(
        Window.partitionBy("warehouse", "run").orderBy("day")
    )
    return (
        _latest_per_day(_loads_and_expiries(ledger), run=run)
        .filter(F.col("run.state") != SUCCESS)
        .withColumn("stretch", F.col("day") - row_number)
        .groupBy("warehouse", "run", "stretch")
        .agg(
            F.date_from_unix_date(F.min("day")).alias("first_date"),
            F.date_from_unix_date(F.max("day")).alias("last_date"),
        )
        .select("warehouse", "first_date", "last_date", "run.*")
    )


def lineage(ledger: DataFrame) -> DataFrame:
    """Return each loaded day's latest successful load, current session gap, and whether the prior day's gap differs.

    Days populated only by merges report the latest merge. Expired days are excluded.
    """
    job = F.col("job")
    daily_runs = _latest_per_day(
        run_records(ledger).filter(
            (F.col("state") == SUCCESS) & job.isin(LOAD, MERGE, RESESSIONIZE, EXPIRE)
        ),
        run=F.struct(job == LOAD, job == MERGE, "success_at", "run_id", "inputs"),
        rule=F.struct("success_at", "run_id", "session_gap_minutes"),
        expired=job == EXPIRE,
    ).filter(~F.col("expired"))
    day_window = Window.partitionBy("warehouse").orderBy("day")
    gap = F.col("rule.session_gap_minutes")
    gap_changed = (F.lag("day").over(day_window) == F.col("day") - 1) & (
        F.lag(gap).over(day_window) != gap
    )
    return daily_runs.select(
        "warehouse",
        F.date_from_unix_date("day").alias("event_date"),
        "loads",
        "run.run_id",
        gap,
        "run.inputs",
        F.coalesce(gap_changed, F.lit(False)).alias("gap_changed"),
    )
