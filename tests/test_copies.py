"""Counting duplicates holds each partition's distinct rows in memory, so partitions must stay small."""

import pytest

from clickloom.operators import copies, skew
from tests.rows import make_click, create_df, values
from tests.traffic import record_calls, count_rows_by_partition


@pytest.mark.parametrize("distinct", [800, 2400])
def test_partitions_stay_small_and_heavy_duplicates_are_preaggregated(
    spark, monkeypatch, distinct
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(copies, "ROWS_PER_BLOCK", 50)
    spread_calls = record_calls(monkeypatch, copies, "spread")
    export_df = create_df(
        spark,
        [make_click(second) for second in range(distinct)] + [make_click(0)] * 999,
    )

    counts_df = copies.count_duplicates(
        export_df, create_df(spark, [make_click(0), make_click(1)])
    )

    assert values(counts_df, "copies", "late_copies") == [(1, 0)] * (distinct - 2) + [
        (2, 1),
        (1001, 1),
    ]
    assert (
        max(count_rows_by_partition(counts_df).values()) <= 200
        and max(count_rows_by_partition(spread_calls[0][-1]).values()) <= 200
    )


def test_prices_that_compare_equal_share_a_bucket(spark):
    export_rows, late_rows = (
        [make_click(0, price=sign * price) for price in (0.0, float("nan"))]
        for sign in (1, -1)
    )
    assert values(
        copies.count_duplicates(
            create_df(spark, export_rows), create_df(spark, late_rows)
        ),
        "copies",
    ) == [2, 2]
