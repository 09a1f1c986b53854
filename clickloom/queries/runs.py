"""Queries over the load run history."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import coverage, runs
from clickloom.queries import definitions as sql
from clickloom.queries.dataset import read_table
from clickloom.sources.ledger import RunLedger
from clickloom.sources.markers import markers_to_ledger_rows, parse_markers
from clickloom.sources.scratch import create_work_folder

_WITH_COVERED_DAYS = f"""{sql.WITH_RUNS},
covered AS (SELECT *, start_date + unnest(range(end_date - start_date + 1))::INT AS day FROM runs)"""


def run_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state, parameters and error of each load run.

    A logged failure takes precedence. Otherwise the state is whichever of success and recovery was
    logged first, or 'started' if neither was.
    """
    return runs.current_states(read_table(spark, data_dir, "run_ledger")).drop("job")


RUN_STATES_SQL = f"""{sql.WITH_RUNS}
SELECT warehouse, run_id, state, started_at,
       CASE state WHEN 'failed' THEN failed_at WHEN 'success' THEN success_at ELSE recovered_at END AS ended_at,
       start_date, end_date, session_gap_minutes, inputs, error_text
FROM runs"""


def recover_crashed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark unfinished runs as recovered in a stored copy of the ledger and return the loads to retry.

    Appends one ledger row per run without modifying existing rows, so a second recovery is a no-op.
    All open runs are assumed to have crashed, so do not call this while a load is in progress.
    """
    ledger = RunLedger(spark, create_work_folder(spark, "ledger"))
    ledger.append(read_table(spark, data_dir, "run_ledger"))
    return ledger.recover().drop("ended_at", "inputs", "error_text", "job")


RECOVER_CRASHED_RUNS_SQL = f"""{sql.WITH_RUNS}
SELECT warehouse, run_id, 'recovered' AS state, started_at, start_date, end_date, session_gap_minutes
FROM runs WHERE runs.state = 'started'"""


def read_run_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON marker files into a typed table.

    Returns one row per marker. The state comes from the path because the value in the body is stale.
    An empty or truncated body yields null fields and sets `readable` to false.
    """
    return parse_markers(read_table(spark, data_dir, "run_markers"))


READ_RUN_MARKERS_SQL = r"""
WITH markers AS (
    SELECT regexp_extract(marker_path, '^(.+)/_jobs/state=([^/]+)/([^/]+)/marker\.json$', ['w', 's', 'r']) AS path,
           try_cast(replace(body, chr(9), '\t') AS JSON) AS doc
    FROM run_markers)
SELECT path.w AS warehouse, path.r AS run_id, path.s AS state, coalesce(json_type(doc) = 'OBJECT', false) AS readable,
       try_cast(doc ->> 'timestamp' AS TIMESTAMP) AS marked_at,
       try_cast(doc ->> 'startDate' AS DATE) AS start_date, try_cast(doc ->> 'endDate' AS DATE) AS end_date,
       CASE WHEN json_type(doc, 'sessionGapMinutes') LIKE '%BIGINT'
            THEN try_cast(doc ->> 'sessionGapMinutes' AS INT) END AS session_gap_minutes,
       try_cast(doc -> 'inputs' AS VARCHAR[]) AS inputs,
       CASE WHEN json_type(doc, 'error') = 'VARCHAR' THEN doc ->> 'error' END AS error_text
FROM markers WHERE path.w <> ''"""


def import_run_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import marker files into a new ledger and count its runs by warehouse and state.

    After the import, ledger reports include runs that predate the ledger.
    """
    ledger = RunLedger(spark, create_work_folder(spark, "ledger"))
    ledger.append(markers_to_ledger_rows(read_table(spark, data_dir, "run_markers")))
    return runs.count_runs_by_state(ledger.rows())


IMPORT_RUN_MARKERS_SQL = f"""
SELECT warehouse, state, count(*) AS runs, min(start_date) AS first_date, max(end_date) AS last_date
FROM (SELECT warehouse, run_id, min(start_date) AS start_date, max(end_date) AS end_date,
             arg_min(state, list_position(['failed', 'success', 'recovered', 'started'], state)) AS state
      FROM ({READ_RUN_MARKERS_SQL}) m WHERE m.state IN ('started', 'success', 'failed', 'recovered') GROUP BY ALL)
GROUP BY ALL"""


def days_to_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to backfill for each warehouse.

    A date needs a backfill if no run covers it or its most recently started run did not succeed. Only
    dates between a warehouse's first and last covered dates are checked.
    """
    return coverage.backfill_ranges(read_table(spark, data_dir, "run_ledger"))


DAYS_TO_BACKFILL_SQL = f"""{_WITH_COVERED_DAYS},
every_day AS (SELECT warehouse, min(day) + unnest(range(max(day) - min(day) + 1))::INT AS day FROM covered GROUP BY 1),
good AS (SELECT warehouse, day FROM covered GROUP BY ALL HAVING last(state ORDER BY started_at, run_id) = 'success')
SELECT warehouse, min(day) AS first_date, max(day) AS last_date, count(*) AS day_count
FROM (SELECT *, day - (row_number() OVER (PARTITION BY warehouse ORDER BY day))::INT AS stretch
      FROM (FROM every_day EXCEPT FROM good))
GROUP BY warehouse, stretch"""


def loads_to_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges, session gap and inputs needed to retry each failed, crashed or open run.

    There is one row per run and contiguous date range not superseded by a later run. The backfill job
    processes these rows.
    """
    return coverage.find_unfinished_loads(
        read_table(spark, data_dir, "run_ledger")
    ).drop("options")


LOADS_TO_REPEAT_SQL = f"""{_WITH_COVERED_DAYS},
latest AS (
    FROM covered QUALIFY row_number() OVER (PARTITION BY warehouse, day ORDER BY started_at DESC, run_id DESC) = 1)
SELECT warehouse, min(day) AS first_date, max(day) AS last_date, started_at, run_id, state, session_gap_minutes, inputs
FROM (SELECT *, day - (row_number() OVER (PARTITION BY warehouse, run_id ORDER BY day))::INT AS stretch
      FROM latest WHERE state <> 'success')
GROUP BY warehouse, started_at, run_id, state, session_gap_minutes, inputs, stretch"""


def day_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful run and its inputs for each date, flagging session gap changes.

    There is one row per warehouse and date, for tracing a metric back to its source. When `gap_changed`
    is true, session counts are not comparable with the previous day's.
    """
    return coverage.lineage(read_table(spark, data_dir, "run_ledger"))


DAY_LINEAGE_SQL = f"""{_WITH_COVERED_DAYS},
latest AS (
    SELECT *, count(*) OVER (PARTITION BY warehouse, day) AS loads FROM covered WHERE state = 'success'
    QUALIFY row_number() OVER (PARTITION BY warehouse, day ORDER BY success_at DESC, run_id DESC) = 1)
SELECT d.warehouse, d.day AS event_date, d.loads, d.run_id, d.session_gap_minutes, d.inputs,
       coalesce(d.session_gap_minutes <> before.session_gap_minutes, false) AS gap_changed
FROM latest d LEFT JOIN latest before ON before.warehouse = d.warehouse AND before.day = d.day - 1"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of runs that violated the single-writer constraint.

    Each pair ran concurrently against the same warehouse. If `shared_days` is positive, they may have
    overwritten each other's partitions.
    """
    return runs.overlaps(read_table(spark, data_dir, "run_ledger"))


OVERLAPPING_RUNS_SQL = f"""{sql.WITH_RUNS},
lasting AS (SELECT *, least(success_at, failed_at) AS ended_at FROM runs WHERE ended_at > started_at)
SELECT a.warehouse, a.run_id AS run_a, b.run_id AS run_b, greatest(a.started_at, b.started_at) AS overlap_start,
       least(a.ended_at, b.ended_at) AS overlap_end,
       CASE WHEN (a.end_date - a.start_date) + (b.end_date - b.start_date) IS NULL THEN 0
            ELSE greatest(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1, 0)
       END AS shared_days
FROM lasting a JOIN lasting b
ON a.warehouse = b.warehouse AND a.run_id < b.run_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at"""


def run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts by state and the median load duration for each warehouse.

    Helps identify tables that need attention. `median_seconds` is the exact median over successful
    runs.
    """
    return runs.reliability(read_table(spark, data_dir, "run_ledger"))


RUN_RELIABILITY_SQL = f"""{sql.WITH_RUNS}
SELECT warehouse, count(*) AS runs, count(*) FILTER (state = 'success') AS success_runs,
       count(*) FILTER (state = 'failed') AS failed_runs, count(*) FILTER (state = 'recovered') AS recovered_runs,
       count(*) FILTER (state = 'started') AS open_runs,
       median((epoch_us(success_at) - epoch_us(started_at)) / 1e6) FILTER (state = 'success') AS median_seconds
FROM runs GROUP BY ALL"""


def time_to_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed or crashed run to the first later successful run that covers its date range.

    `repair_seconds` is the time from the original run's start to the rerun's success, during which the
    data was unreliable. It is null until such a rerun exists.
    """
    return runs.repairs(read_table(spark, data_dir, "run_ledger"))


TIME_TO_REPAIR_SQL = f"""{sql.WITH_RUNS}
SELECT b.warehouse, b.run_id, b.state, r.run_id AS repair_run_id,
       (epoch_us(r.success_at) - epoch_us(b.started_at)) / 1e6 AS repair_seconds
FROM runs b LEFT JOIN (FROM runs WHERE state = 'success') r
ON r.warehouse = b.warehouse AND r.started_at > b.started_at
   AND r.start_date <= b.start_date AND r.end_date >= b.end_date
WHERE b.state IN ('failed', 'recovered') AND b.started_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.warehouse, b.run_id ORDER BY r.started_at, r.run_id) = 1"""
