from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from clickloom.functions import shop, times
from clickloom.operators.events import published_columns, timestamped_events
from tests.made_up import BAD_TIMES
from tests.rows import START_EPOCH_SECONDS, make_click, events, create_df, values


def test_timezone_suffix_is_optional(spark):
    rows = [make_click("2019-10-01 00:00:00 UTC"), make_click("2019-10-01 00:00:00")]
    assert values(events(spark, rows), "event_second") == [START_EPOCH_SECONDS] * 2


def test_drops_invalid_and_malformed_timestamps(spark):
    edge_cases = (
        "2019-10-01 24:00:00",
        "2019-10-01 23:59:60",
        "2019-02-29 00:00:00",
        "2019-10-1 00:00:00",
        "2019-10-01 00:00:00 utc",
        "2019-10-01 00:00:00\n",
        "２０１９-10-01 00:00:00",
        "2019-10-01",
    )
    assert (
        events(spark, [make_click(text) for text in BAD_TIMES + edge_cases]).collect()
        == []
    )


@pytest.mark.parametrize(
    "zone", ["UTC", "Asia/Seoul", "America/New_York", "Pacific/Chatham"]
)
def test_results_are_independent_of_session_timezone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    # The first timestamp falls in the DST gap if interpreted as New York local time.
    events_df = events(
        session,
        [make_click("2019-03-10 02:30:00 UTC"), make_click("2019-10-31 15:30:00 UTC")],
    )
    result_df = events_df.select(
        "event_second",
        *published_columns()[:2],
        "event_date",
        times.week_start("event_date")
    )
    assert values(result_df) == [
        (
            1552185000,
            datetime(2019, 3, 10, 2, 30),
            datetime(2019, 3, 10, 11, 30),
            date(2019, 3, 10),
            date(2019, 3, 4),
        ),
        (
            1572535800,
            datetime(2019, 10, 31, 15, 30),
            datetime(2019, 11, 1, 0, 30),
            date(2019, 11, 1),
            date(2019, 10, 28),
        ),
    ]


def test_seoul_date_rolls_over_at_15_utc(spark):
    rows = [make_click("2019-10-31 14:59:59"), make_click("2019-10-31 15:00:00")]
    assert values(events(spark, rows), "event_date") == [
        date(2019, 10, 31),
        date(2019, 11, 1),
    ]
    assert times.seoul_midnight(date(2019, 11, 1)) == 1572534000


def test_seoul_time_applies_historical_dst(spark):
    events_df = events(spark, [make_click("1988-07-01 14:00:00")])
    assert values(events_df.select(times.seoul_time("event_second"))) == [
        (datetime(1988, 7, 2),)
    ]


@pytest.mark.parametrize(
    "time",
    ["TIMESTAMP_NTZ '1969-12-31 23:59:59.5'", "TIMESTAMP '1969-12-31 23:59:59.5Z'"],
)
def test_timestamp_columns_are_floored_to_epoch_seconds(spark, time):
    df = spark.range(1).select(F.col("id").alias("user_id"), F.expr(time).alias("ts"))
    assert values(timestamped_events(df, "ts"), "event_second") == [-1]


def test_rejects_non_timestamp_time_column(spark):
    with pytest.raises(ValueError, match="must be a timestamp"):
        timestamped_events(create_df(spark, []), "event_time")


def test_department_is_first_segment_of_category_code(spark):
    df = create_df(
        spark,
        [make_click(0, category_code=code) for code in ("a.b.c", " A", ".b", "", None)],
    )
    assert [row[0] for row in df.select(shop.department()).collect()] == [
        "a",
        " A",
        "unknown",
        "unknown",
        "unknown",
    ]


def test_revenue_includes_only_finite_purchase_prices(spark):
    prices = (2.5, -1.0, float("nan"), float("inf"), float("-inf"), None)
    df = create_df(
        spark,
        [
            make_click(0, price=9.0),
            *(make_click(0, kind="purchase", price=price) for price in prices),
        ],
    )
    assert df.agg(F.sum(shop.revenue())).first()[0] == 1.5
