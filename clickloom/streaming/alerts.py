"""Monitor the run ledger and raise an alert for each run that fails, is recovered after a crash, or stalls.

Each stored row has a `status`. An alert is 'raised' once. An open run that is not yet overdue is
'waiting' and is carried forward to the next micro-batch. A stall alert is 'withdrawn' if a
late-arriving row shows that the run ended by its deadline.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.runs import (
    FAILED,
    RECOVERED,
    RUN_KEY,
    STARTED,
    STATES,
    SUCCESS,
    state_times,
)
from clickloom.sources.scratch import materialized_batch
from clickloom.streaming.runtime import (
    BatchTable,
    StreamConfig,
    first_seen_in_batch,
    batch_timestamp,
)

STALLED = "stalled"
RAISED = "raised"
WAITING = "waiting"
WITHDRAWN = "withdrawn"
ALERT_COLUMNS = (*RUN_KEY, "alert", "alert_at")


def _alert_table(spark: SparkSession, folder: str) -> BatchTable:
    schema_ddl = "warehouse string, run_id string, alert string, alert_at timestamp_ntz, status string"
    return BatchTable(spark, folder, schema_ddl)


def start_run_alerts(
    ledger: DataFrame,
    folder: str,
    stall_minutes: int = 60,
    pace: StreamConfig = StreamConfig(),
) -> StreamingQuery:
    """Generate alerts from a stream of ledger rows and write them to `folder`.

    A run is stalled if it logged no terminal state within `stall_minutes` and the ledger has advanced past that
    deadline. This uses the ledger's event time, so results do not depend on processing time or arrival order.
    """
    table = _alert_table(ledger.sparkSession, folder)

    def write_alert_changes(batch_df: DataFrame, batch_id: int) -> None:
        with materialized_batch(ledger.sparkSession, batch_df) as runs:
            table.add(
                _compute_alert_changes(runs, table.read(), batch_id, stall_minutes),
                batch_id,
            )

    return table.fill(_run_progress(ledger), pace, write_alert_changes)


def _compute_alert_changes(
    runs: DataFrame, stored_alerts: DataFrame, batch_id: int, stall_minutes: int
) -> DataFrame:
    """Return the raised, withdrawn and still-waiting alerts to write for a micro-batch that updated `runs`."""
    status = F.col("status")
    ledger_time = runs.agg(F.max("last_logged_at")).scalar()
    updates = _derive_alert_updates(runs.dropna(subset=RUN_KEY), stall_minutes)
    withdrawals = updates.filter(status == WITHDRAWN)
    pending_stalls = stored_alerts.filter(
        (F.col("batch") == batch_id - 1) & (status == WAITING)
    ).drop("batch")
    raised_stalls = stored_alerts.filter(
        (F.col("batch") < batch_id) & (F.col("alert") == STALLED) & (status == RAISED)
    )
    return (
        updates.filter(status != WITHDRAWN)
        .unionByName(pending_stalls.join(withdrawals, list(ALERT_COLUMNS), "left_anti"))
        .withColumn(
            "status", F.when(F.col("alert_at") < ledger_time, RAISED).otherwise(status)
        )
        .unionByName(withdrawals.join(raised_stalls, list(ALERT_COLUMNS), "left_semi"))
    )


def _run_progress(ledger: DataFrame) -> DataFrame:
    """Aggregate each run's state timestamps and flag newly seen states. A null run key covers the whole ledger."""
    new_state_flags = [
        first_seen_in_batch(F.col("state") == state).alias(f"just_{state}")
        for state in (STARTED, FAILED, RECOVERED)
    ]
    return (
        ledger.filter(F.col("state").isin(*STATES))
        .select(
            "state", "logged_at", F.inline(F.array(F.struct(*RUN_KEY), F.lit(None)))
        )
        .select("*", batch_timestamp())
        .groupBy(*RUN_KEY)
        .agg(
            *state_times(), *new_state_flags, F.max("logged_at").alias("last_logged_at")
        )
    )


def _derive_alert_updates(runs: DataFrame, stall_minutes: int) -> DataFrame:
    """Derive alert status updates from the runs updated in this micro-batch."""
    deadline = F.timestamp_add("MINUTE", F.lit(stall_minutes), "started_at")
    ended_in_time = F.nvl(
        F.least(*(f"{state}_at" for state in (SUCCESS, FAILED, RECOVERED))) <= deadline,
        F.lit(False),
    )

    def build_alert(
        condition: Column, alert_type: str, alert_at: Column, status: str
    ) -> Column:
        alert = F.struct(
            F.lit(alert_type).alias("alert"),
            alert_at.alias("alert_at"),
            F.lit(status).alias("status"),
        )
        return F.when(condition, alert)

    alerts = F.array(
        build_alert(F.col("just_failed"), FAILED, F.col("failed_at"), RAISED),
        build_alert(F.col("just_recovered"), RECOVERED, F.col("recovered_at"), RAISED),
        build_alert(F.col("just_started") & ~ended_in_time, STALLED, deadline, WAITING),
        build_alert(ended_in_time, STALLED, deadline, WITHDRAWN),
    )
    return runs.select(*RUN_KEY, F.inline(alerts)).dropna(subset="alert")


def read_run_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts that have been raised and not withdrawn."""
    alerts = _alert_table(spark, folder).read()
    withdrawals = alerts.filter(F.col("status") == WITHDRAWN)
    return (
        alerts.filter(F.col("status") == RAISED)
        .join(withdrawals, list(ALERT_COLUMNS), "left_anti")
        .select(*ALERT_COLUMNS)
    )
