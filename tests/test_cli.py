import pytest
from pyspark.errors import AnalysisException

from clickloom.cli import main
from clickloom.plans.load import store_sessions
from clickloom.queries.index import all_queries
from clickloom.schemas import LEDGER_SCHEMA
from clickloom.sources.day_folder import read_days
from clickloom.sources.ledger import RunLedger
from tests.rows import DAY, make_click, create_df, run, session_id, values, write_csv

OCTOBER = "--first-day 2019-10-01 --last-day 2019-10-31"


@pytest.fixture
def clickloom(spark, capsys):
    """Provide a function that runs a CLI command in the test SparkSession and returns stdout with spaces removed."""

    def run_cli(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_loads_maintains_and_reports_on_table(
    spark, clickloom, tmp_path, catalog_table
):
    path = tmp_path / "table"
    catalog_args = f"--database {catalog_table.database} --table {catalog_table.table}"
    export_path = write_csv(
        tmp_path / "export.csv", [make_click(0), make_click(400), make_click(1000)]
    )
    late_path = write_csv(
        tmp_path / "late.csv", [make_click(0), make_click(200), make_click(DAY, user=2)]
    )

    assert "|2019-09-30|3|" in clickloom(
        f"load --input {export_path} --table-path {path} {catalog_args} {OCTOBER} --report"
    )
    assert "|success|" in clickloom(f"runs --ledger-path {path}")

    clickloom(f"merge --input {late_path} --table-path {path}")
    clickloom(f"compact --table-path {path}")
    assert "|2019-09-30|2|" in clickloom(f"report {catalog_args} {OCTOBER}")
    clickloom(f"restore --table-path {path} {catalog_args}")

    assert "|2019-10-01|4|1|1|" in clickloom(
        f"audit --table-path {path} --gap-minutes 30"
    )
    clickloom(f"resessionize --table-path {path} --gap-minutes 30")
    assert set(values(read_days(spark, str(path)), "session_id")) == {
        session_id(0),
        session_id(DAY, user=2),
    }

    catalog_table.drop(spark)
    assert (
        clickloom(f"report --table-path {path} {catalog_args} {OCTOBER}").count(
            "|2019-09-30|2|"
        )
        == 2
    )


def test_failed_load_triggers_alert_and_is_repaired_by_backfill(
    clickloom, tmp_path, catalog_table
):
    path = tmp_path / "table"
    export_path = tmp_path / "export.csv"
    table_args = f"--table-path {path} --database {catalog_table.database}"
    alerts_command = f"alerts --ledger-path {path} --folder {tmp_path}/alerts"
    assert "|failed|" not in clickloom(alerts_command)
    with pytest.raises(AnalysisException):
        clickloom(f"load --input {export_path} {table_args} {OCTOBER}")
    assert "|failed|" in clickloom(alerts_command)

    write_csv(export_path, [make_click(0), make_click(600, kind="cart")])
    clickloom(f"backfill {table_args}")
    assert "|2019-09-30|1|1|1|0|" in clickloom(
        f"analyze session_funnel --table-path {path} {OCTOBER} --gap-minutes 30"
    )


def test_large_ledger_is_printed_and_exported_in_order_without_truncation(
    spark, clickloom, tmp_path
):
    run_ids = [f"r{index:03}" for index in range(500)]
    rows = [row for run_id in reversed(run_ids) for row in run(run_id, started=0)]
    RunLedger(spark, str(tmp_path)).append(create_df(spark, rows, LEDGER_SCHEMA))
    assert [
        line.split("|")[2]
        for line in clickloom(f"runs --ledger-path {tmp_path}").splitlines()[2:]
    ] == run_ids
    clickloom(f"runs --ledger-path {tmp_path} --output {tmp_path}/runs")
    assert values(spark.read.parquet(f"{tmp_path}/runs"), "run_id") == run_ids


def test_erase_and_expire_list_partition_directories_to_delete(
    spark, clickloom, tmp_path
):
    table_args = f"--table-path {tmp_path}/table"
    store_sessions(
        create_df(spark, [make_click(0), make_click(DAY, user=2), make_click(2 * DAY)]),
        f"{tmp_path}/table",
    )
    (tmp_path / "users.txt").write_text("2\n")
    assert clickloom(f"erase {table_args} --users {tmp_path}/users.txt").endswith(
        "event_date=2019-10-02\n"
    )
    assert clickloom(f"expire {table_args} --keep-from 2019-10-02") == clickloom(
        f"leftovers {table_args}"
    )
    assert "|2019-09-30|1|1|1|2|" in clickloom(f"history {table_args}")


def test_sketches_accumulate_across_runs_without_double_counting_days(
    spark, clickloom, tmp_path
):
    store_sessions(
        create_df(spark, [make_click(0), make_click(DAY), make_click(DAY, user=2)]),
        f"{tmp_path}/table",
    )
    for day in ("2019-10-01", "2019-10-02", "2019-10-02"):
        path_args = f"--table-path {tmp_path}/table --sketch-path {tmp_path}/sketches"
        output = clickloom(f"sketch {path_args} --first-day {day} --last-day {day}")
    assert "|month|2019-10-01|2|2|" in output


def test_quarantine_prints_invalid_lines_with_reason(clickloom, tmp_path):
    export_path = write_csv(
        tmp_path / "export.csv", [make_click(0), make_click(0, user=None)]
    )
    assert "|no_user|true|" in clickloom(
        f"quarantine --input {export_path} --output {tmp_path}/faulty"
    )


def test_imported_markers_can_be_recovered(spark, clickloom, tmp_path):
    marker = tmp_path / "_jobs" / "state=started" / "dead" / "marker.json"
    marker.parent.mkdir(parents=True)
    marker.write_text('{"startDate":"2019-10-01"}')
    clickloom(f"import-markers --warehouses {tmp_path} --ledger-path {tmp_path}")
    assert "|dead|recovered|" in clickloom(f"recover --ledger-path {tmp_path}")
    assert values(RunLedger(spark, str(tmp_path)).states(), "state") == ["recovered"]


def test_stream_resumes_from_checkpoint(clickloom, tmp_path):
    for user_count in (1, 2):
        write_csv(tmp_path / "inbox" / f"{user_count}.csv", [make_click(0, user_count)])
        output = clickloom(
            f"stream weekly-users --inbox {tmp_path}/inbox --folder {tmp_path}/users"
        )
        assert f"|2019-09-30|{user_count}|{user_count}|" in output


def test_query_result_is_printed_or_written(spark, clickloom, small_data, tmp_path):
    assert "|wau_users|" in clickloom(f"query wau_by_user --data-dir {small_data}")
    clickloom(f"query wau_by_user --data-dir {small_data} --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 9


def test_queries_flag_lists_all_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (f"load --table-path t {OCTOBER}", "--input"),
        (f"load --input e --table-path t {OCTOBER} --gap-minutes 0", "above 0"),
        ("report --first-day 2019-10-02 --last-day 2019-10-01", "before the first"),
        (f"report {OCTOBER} --table a.b", "the table name"),
        ("query no_such_query --data-dir d", "invalid choice"),
    ],
)
def test_rejects_invalid_arguments_before_running(capsys, line, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
    assert complaint in capsys.readouterr().err
