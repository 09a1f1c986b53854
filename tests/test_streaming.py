"""Test the streaming jobs by stopping them after each batch and resuming from the checkpoint."""

import json
import shutil
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.schemas import DELIVERY_SCHEMA, LEDGER_SCHEMA, SOURCE_SCHEMA
from clickloom.sources.exports import stream_csv_events
from clickloom.sources.scratch import CHECKPOINT_SETTING
from clickloom.streaming import (
    active_users,
    alerts,
    change_table,
    conversions,
    ingest,
    sessions,
)
from clickloom.streaming.runtime import (
    CHECKPOINT_FOLDER,
    STATE_SETTINGS,
    BatchTable,
    StreamConfig,
)
from tests.rows import (
    DAY,
    HOUR,
    make_click,
    create_df,
    kst,
    run,
    session_id,
    utc,
    values,
    write_csv,
    write_parquet,
)


class StreamingJobHarness:
    """Run a streaming job against an input directory of Parquet files."""

    def __init__(self, spark, base_dir, start, schema=SOURCE_SCHEMA, **options):
        self.inbox = base_dir / "inbox"
        self.folder = str(base_dir / "results")
        self.schema = schema
        self.inbox.mkdir()
        stream_df = spark.readStream.schema(schema).parquet(str(self.inbox))
        self.start = partial(start, stream_df, folder=self.folder, **options)

    def deliver(self, rows):
        write_parquet(
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet", rows, self.schema
        )

    def run(self, *batches):
        for rows in batches:
            self.deliver(rows)
            self.resume()

    def resume(self):
        self.start().awaitTermination()

    def crash_in(self, rows, monkeypatch, after_storing):
        """Simulate a mid-batch failure so the batch is not committed to the checkpoint."""
        original_add = BatchTable.add

        def inject_failure(table, *args):
            if after_storing:
                original_add(table, *args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchTable, "add", inject_failure)
            self.run(rows)


def test_csv_files_are_appended_to_date_partitions_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "events")
    rows_by_file = {
        "a": [make_click(DAY), make_click(DAY), make_click(None)],
        "b": [make_click(0, user=2)],
        "c": [make_click(DAY, user=3)],
    }
    for names in ("a", "bc", ""):
        for name in names:
            write_csv(input_dir / f"{name}.csv", rows_by_file[name])
        stream_df = stream_csv_events(spark, str(input_dir), max_files_per_batch=1)
        ingest.start_event_folder(stream_df, output_dir).awaitTermination()

    partitions = sorted(Path(output_dir).glob("event_date=*"))
    assert [partition.name for partition in partitions] == [
        "event_date=2019-10-01",
        "event_date=2019-10-02",
    ]
    committed_file = next(partitions[0].glob("*.snappy.parquet"))
    shutil.copy(committed_file, committed_file.with_name("left-by-a-dead-task.parquet"))
    assert values(ingest.read_event_folder(spark, output_dir), "user_id") == [
        1,
        1,
        2,
        3,
    ]


def test_late_event_merges_sessions_and_emits_retractions(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, sessions.start_sessions)
    job.run(
        [make_click(0), make_click(400), make_click(700), make_click(0, user=2)],
        [make_click(200), make_click(200)],
    )

    assert values(
        sessions.read_sessions(spark, job.folder),
        "session_id",
        "session_end_kst",
        "events",
    ) == [
        (session_id(0), kst(400), 4),
        (session_id(700), kst(700), 1),
        (session_id(0, user=2), kst(0), 1),
    ]
    changes = values(
        sessions.read_session_changes(spark, job.folder).filter("batch = 1"),
        "weight",
        "session_id",
    )
    assert changes == [(-1, session_id(0)), (-1, session_id(400)), (1, session_id(0))]


def test_new_event_extends_multi_day_session(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, sessions.start_sessions, gap_minutes=120)
    job.run(
        [make_click(second) for second in range(0, 4 * DAY, HOUR)],
        [make_click(4 * DAY)],
    )
    assert values(
        sessions.read_sessions(spark, job.folder), "session_id", "events"
    ) == [(session_id(0), 97)]


@pytest.mark.parametrize("after_storing", [False, True])
def test_batch_replay_after_crash_is_idempotent(
    spark, tmp_path, monkeypatch, after_storing
):
    job = StreamingJobHarness(spark, tmp_path, active_users.start_weekly_users)
    job.run([make_click(0), make_click("2036-01-01 00:00:00")])
    job.crash_in([make_click(5), make_click(5, user=2)], monkeypatch, after_storing)
    job.run([make_click(9, user=2)])
    assert values(active_users.read_weekly_users(spark, job.folder)) == [
        ("2019-09-30", 2, 4),
        ("2035-12-31", 1, 1),
    ]


@pytest.mark.parametrize("after_storing", [False, True])
def test_sessions_recover_from_mid_batch_crash(
    spark, tmp_path, monkeypatch, after_storing
):
    job = StreamingJobHarness(spark, tmp_path, sessions.start_sessions)
    job.run([make_click(0), make_click(400)])
    job.crash_in([make_click(200)], monkeypatch, after_storing)
    job.run([make_click(600)])
    assert values(
        sessions.read_sessions(spark, job.folder), "session_id", "events"
    ) == [(session_id(0), 4)]


def test_files_read_per_session_batch_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    original_changes_in = change_table.ChangeTable.changes_in
    file_counts = []

    def record_file_count(*args):
        file_counts.append(len((changes_df := original_changes_in(*args)).inputFiles()))
        return changes_df

    job = StreamingJobHarness(spark, tmp_path, sessions.start_sessions)
    with monkeypatch.context() as patch:
        patch.setattr(change_table, "FOLDERS_PER_PART", 2)
        patch.setattr(change_table.ChangeTable, "changes_in", record_file_count)
        job.run(
            [make_click(week * 7 * DAY) for week in range(6)],
            *([make_click(second)] for second in (100, 200, 300, 400)),
        )

    assert max(file_counts) == 2
    assert values(sessions.read_sessions(spark, job.folder), "events") == [1] * 5 + [5]
    assert sum(values(sessions.read_session_changes(spark, job.folder), "weight")) == 6


@pytest.mark.parametrize("after_storing", [False, True])
def test_deduplication_recovers_from_crash_and_reads_only_matching_partitions(
    spark, tmp_path, monkeypatch, after_storing
):
    export_path = Path(
        write_parquet(tmp_path / "export.parquet", [make_click(0), make_click(DAY)])
    )
    job = StreamingJobHarness(
        spark,
        tmp_path,
        ingest.start_new_rows,
        known=spark.read.parquet(str(export_path)),
    )
    job.crash_in([make_click(0), make_click(5)], monkeypatch, after_storing)
    # Deliberately corrupt both files so the test fails if either is read again.
    for unused_file in (
        export_path,
        next(
            max(Path(job.folder, ingest.KNOWN_FOLDER).glob("*/day=*")).glob("*.parquet")
        ),
    ):
        unused_file.write_bytes(b"not Parquet")
    job.run([make_click(0), make_click(5), make_click(9)])
    assert values(ingest.read_new_rows(spark, job.folder), "event_time") == [
        f"{utc(5)} UTC",
        f"{utc(9)} UTC",
    ]


def test_clock_rollback_does_not_double_count_users(spark, tmp_path, monkeypatch):
    job = StreamingJobHarness(spark, tmp_path, active_users.start_weekly_users)
    job.run([make_click(0)])
    job.crash_in(
        [make_click(5), make_click(5, user=2)], monkeypatch, after_storing=False
    )
    offsets_dir = Path(job.folder, CHECKPOINT_FOLDER, "offsets")
    version, metadata, *source_offsets = (offsets_dir / "1").read_text().splitlines()
    backdated_metadata = json.dumps({**json.loads(metadata), "batchTimestampMs": 1000})
    (offsets_dir / "1").write_text(
        "\n".join([version, backdated_metadata, *source_offsets])
    )
    (offsets_dir / ".1.crc").unlink()

    job.resume()

    assert values(active_users.read_weekly_users(spark, job.folder)) == [
        ("2019-09-30", 2, 3)
    ]


def make_delivery(event_time, at, user=1):
    return {"delivery_no": 1, "delivered_at": utc(at), **make_click(event_time, user)}


@pytest.mark.parametrize("days", [(90, 30, 0), (30, 90, 0)])
def test_on_time_events_are_counted_regardless_of_delivery_order(spark, tmp_path, days):
    job = StreamingJobHarness(
        spark, tmp_path, active_users.start_sliding_users, DELIVERY_SCHEMA
    )
    job.run(*([make_delivery(day * DAY, at=day * DAY)] for day in days))
    window_starts = [
        kst(day * DAY - offset)
        for day in sorted(days)
        for offset in (2700, 1800, 900, 0)
    ]
    assert values(active_users.read_sliding_users(spark, job.folder)) == [
        (start, 1, 1) for start in window_starts
    ]


def test_on_time_event_falls_in_four_sliding_windows(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, active_users.start_sliding_users, DELIVERY_SCHEMA
    )
    job.run(
        [make_delivery(0, at=0), make_delivery(99 * DAY, at=0)],
        [make_delivery(900, at=900 + 2 * DAY)],
    )
    assert values(active_users.read_sliding_users(spark, job.folder)) == [
        (kst(start), 1, event_count)
        for start, event_count in zip(
            range(-2700, 1800, 900), [1, 2, 2, 2, 1], strict=True
        )
    ]


def test_late_and_future_events_are_quarantined(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, active_users.start_untimely_events, DELIVERY_SCHEMA
    )
    delay_by_user = {1: -0.5, 2: 0, 3: 2 * DAY, 4: 2 * DAY + 0.5, None: -1}
    job.run(
        [make_delivery(0, at=delay, user=user) for user, delay in delay_by_user.items()]
    )
    assert values(
        active_users.read_out_of_window_events(spark, job.folder), "user_id"
    ) == [1, 4]


def test_deduplicates_rows_within_and_across_batches(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, ingest.start_new_rows, known=create_df(spark, [make_click(0)])
    )
    job.run(
        [make_click(0), make_click(0, user=2), make_click(0, user=2), {}],
        [make_click(0, user=2), {}, make_click(0, user=3)],
    )
    assert values(ingest.read_new_rows(spark, job.folder), "user_id") == [2, 3, None]


def test_carts_and_purchases_match_once_regardless_of_arrival_order(spark, tmp_path):
    def make_clicks(event_type, *seconds, **kwargs):
        return [make_click(second, kind=event_type, **kwargs) for second in seconds]

    job = StreamingJobHarness(spark, tmp_path, conversions.start_conversions)
    job.run(
        make_clicks("purchase", 999, 2800, 2801)
        + make_clicks("purchase", 1000, product=2),
        make_clicks("cart", 1000, 1000) + make_clicks("cart", 1000, user=2),
        make_clicks("cart", 1000) + make_clicks("purchase", 1000, 2800),
    )
    assert values(conversions.read_conversions(spark, job.folder)) == [
        (1, 1, utc(1000), utc(1000), 0),
        (1, 1, utc(1000), utc(2800), 1800),
    ]


def test_redelivered_carts_and_purchases_do_not_grow_state(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, conversions.start_conversions)
    job.run(*[[make_click(0, kind="cart"), make_click(5, kind="purchase")]] * 3)
    provider_key = next(key for key in STATE_SETTINGS if key.endswith("providerClass"))
    spark.conf.set(provider_key, STATE_SETTINGS[provider_key])
    try:
        checkpoint = f"{job.folder}/{CHECKPOINT_FOLDER}"
        first_state, last_state = (
            spark.read.load(checkpoint, "statestore", batchId=batch_id).collect()
            for batch_id in (0, 2)
        )
    finally:
        spark.conf.unset(provider_key)
    assert len(first_state) == 2 and sorted(last_state) == sorted(first_state)
    assert values(conversions.read_conversions(spark, job.folder), "wait_seconds") == [
        5
    ]


@pytest.mark.parametrize("after_storing", [False, True])
def test_conversions_are_written_exactly_once_across_crash_and_compaction(
    spark, tmp_path, monkeypatch, after_storing
):
    monkeypatch.setattr(change_table, "FOLDERS_PER_PART", 2)
    job = StreamingJobHarness(spark, tmp_path, conversions.start_conversions)
    job.run([make_click(0, kind="cart"), make_click(5, kind="purchase")])
    job.crash_in([make_click(7, kind="purchase")], monkeypatch, after_storing)
    job.run([make_click(0, kind="cart"), make_click(9, kind="purchase")])
    assert values(conversions.read_conversions(spark, job.folder), "wait_seconds") == [
        5,
        7,
        9,
    ]
    assert (
        change_table.ChangeTable(spark, job.folder, conversions.MATCH_COLUMNS)
        .feed()
        .count()
        == 3
    )


def test_stall_alert_fires_when_ledger_advances_and_is_retracted_on_late_completion(
    spark, tmp_path
):
    job = StreamingJobHarness(spark, tmp_path, alerts.start_run_alerts, LEDGER_SCHEMA)

    def get_active_alerts() -> list[tuple[str, str, datetime]]:
        return values(
            alerts.read_run_alerts(spark, job.folder), "run_id", "alert", "alert_at"
        )

    job.run(run("a", started=0) + run("b", started=0) + run("c", failed=HOUR))
    assert get_active_alerts() == [("c", "failed", utc(HOUR))]

    job.run(run("b", recovered=HOUR + 1) + run("c", failed=HOUR))
    persistent_alerts = [
        ("b", "recovered", utc(HOUR + 1)),
        ("b", "stalled", utc(HOUR)),
        ("c", "failed", utc(HOUR)),
    ]
    assert get_active_alerts() == [("a", "stalled", utc(HOUR)), *persistent_alerts]

    job.run(run("a", success=HOUR))
    assert get_active_alerts() == persistent_alerts


def test_batch_updates_state_once_and_cleans_up_scratch_dirs(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, alerts.start_run_alerts, LEDGER_SCHEMA)
    job.deliver(run("a", started=0, failed=5))
    query = job.start()
    query.awaitTermination()
    # One state key for the run and one for the ledger as a whole.
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 2
    assert (
        list(Path(spark.conf.get(CHECKPOINT_SETTING)).glob("clickloom-batch-*")) == []
    )


def test_long_running_job_leaves_spark_session_config_unchanged(spark, tmp_path):
    config_keys = [*STATE_SETTINGS, "spark.sql.shuffle.partitions"]
    original_values = [spark.conf.get(key, None) for key in config_keys]
    job = StreamingJobHarness(
        spark,
        tmp_path,
        active_users.start_weekly_users,
        pace=StreamConfig("100 milliseconds", state_partitions=1),
    )
    query = job.start()
    try:
        for user in (1, 2):
            job.deliver([make_click(0), make_click(0, user)])
            query.processAllAvailable()
        assert [spark.conf.get(key, None) for key in config_keys] == original_values
    finally:
        query.stop()
    assert values(active_users.read_weekly_users(spark, job.folder)) == [
        ("2019-09-30", 2, 4)
    ]
