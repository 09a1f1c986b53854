"""Tests that built-in queries match their reference SQL and handle empty tables."""

import pytest

from clickloom.queries.index import all_queries, get_reference_sql
from tests.compare import assert_matches_sql
from tests.made_up import write_tables

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward_data", "empty_data"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []


def test_audit_derives_months_from_export(spark, tmp_path):
    csv_lines = [
        {"file_path": f"{month}/export.csv", "line_no": line_no, "line_text": text}
        for month in ("2019-10", "2020-02")
        for line_no, text in enumerate(
            ["header", f"{month}-29 00:00:00 UTC,view,1,1,,,1.0,1,"], start=1
        )
    ]
    audit_df = QUERIES["audit_stored_sessions"](
        spark, write_tables(tmp_path, event_csv_lines=csv_lines)
    )
    assert sorted(str(row.event_date) for row in audit_df.collect()) == [
        "2019-10-29",
        "2020-02-29",
    ]


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
