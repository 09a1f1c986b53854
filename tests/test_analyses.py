"""Each analysis of the stored table matches the query of the same name run on the export."""

import pytest

from clickloom.parameters import DayRange
from clickloom.plans.analyses import ANALYSES, CALENDAR_ANALYSES, analyze
from clickloom.plans.load import store_sessions
from clickloom.queries.dataset import REPORT_DAYS, read_table
from clickloom.queries.index import all_queries, get_reference_sql
from clickloom.sources.day_folder import read_days
from tests.compare import assert_matches_sql
from tests.made_up import write_tables
from tests.rows import DAY, KST_MIDNIGHT, make_click, session_id, values

ALL_DAYS = DayRange("1969-01-01", "2020-12-31")


@pytest.fixture(scope="module")
def table(spark, awkward_data, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("table"))
    store_sessions(read_table(spark, awkward_data, "shop_events"), path)
    return read_days(spark, path)


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_matches_query(spark, table, awkward_data, name):
    result_df = analyze(
        table, name, REPORT_DAYS if name in CALENDAR_ANALYSES else ALL_DAYS
    )
    query = all_queries()[name]
    if get_reference_sql(query):
        assert_matches_sql(result_df, awkward_data, get_reference_sql(query))
    else:
        expected_df = query(spark, awkward_data)
        assert (result_df.dtypes, result_df.count()) == (
            expected_df.dtypes,
            expected_df.count(),
        )


def test_rejects_unknown_analysis(table):
    with pytest.raises(ValueError, match="no analysis named"):
        analyze(table, "horoscope", ALL_DAYS)


# Monday, October 14 to Sunday, October 20, as a date range and as offsets in seconds.
MID_TABLE_RANGE = DayRange("2019-10-14", "2019-10-20")
BEGIN = KST_MIDNIGHT + 12 * DAY
END = KST_MIDNIGHT + 19 * DAY
IN_RANGE_SQL = "BETWEEN DATE '2019-10-14' AND DATE '2019-10-20'"


@pytest.fixture(scope="module")
def edge_data(tmp_path_factory):
    """Write events whose users, sessions, carts and purchases cross both boundaries of the date range."""
    clicks = [
        *(
            make_click(second)
            for second in (0, BEGIN - 6 * DAY, BEGIN - 100, END + 9 * DAY)
        ),
        make_click(BEGIN + 100, kind="purchase"),
        *(
            make_click(END - 100, user=2, kind="cart", product=product)
            for product in (1, 2)
        ),
        make_click(END + 100, user=2, kind="remove_from_cart"),
        make_click(END + DAY, user=2, kind="purchase", product=2),
        make_click(BEGIN - DAY, user=3),
        *(make_click(BEGIN + second, user=4) for second in (0, 600)),
    ]
    return write_tables(tmp_path_factory.mktemp("edges"), shop_events=clicks)


@pytest.fixture(scope="module")
def edge_table(spark, edge_data):
    store_sessions(read_table(spark, edge_data, "shop_events"), f"{edge_data}/table")
    return read_days(spark, f"{edge_data}/table")


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("weekly_growth_accounting", f"week_start_kst::DATE {IN_RANGE_SQL}"),
        ("weekly_retention", f"cohort_week::DATE {IN_RANGE_SQL}"),
        ("activity_streaks", f"first_date {IN_RANGE_SQL} OR last_date {IN_RANGE_SQL}"),
        (
            "purchase_attribution",
            f"(purchased_at_utc + INTERVAL 9 HOUR)::DATE {IN_RANGE_SQL}",
        ),
        ("abandoned_carts", f"(carted_at_utc + INTERVAL 9 HOUR)::DATE {IN_RANGE_SQL}"),
        ("session_summary", f"session_start_kst::DATE {IN_RANGE_SQL}"),
        ("peak_concurrent_sessions", f"hour_kst::DATE {IN_RANGE_SQL}"),
    ],
)
def test_mid_table_range_matches_filtered_full_result(
    edge_table, edge_data, name, kept
):
    result_df = analyze(edge_table, name, MID_TABLE_RANGE)
    assert_matches_sql(
        result_df,
        edge_data,
        f"FROM ({get_reference_sql(all_queries()[name])}) WHERE {kept}",
    )


def test_reuses_stored_sessions_unless_gap_is_overridden(spark, edge_data, tmp_path):
    store_sessions(
        read_table(spark, edge_data, "shop_events").filter("user_id = 4"),
        str(tmp_path),
        gap_minutes=30,
    )
    for gap, starts in ((None, [BEGIN]), (5, [BEGIN, BEGIN + 600])):
        result_df = analyze(
            read_days(spark, str(tmp_path)), "session_summary", MID_TABLE_RANGE, gap
        )
        assert values(result_df, "session_id") == [
            session_id(start, user=4) for start in starts
        ]
