"""Test that partitions stay small in the weekly segment report, since each task holds its users in memory."""

import pytest

from clickloom.operators import skew, weekly
from clickloom.queries import audience
from tests.rows import make_click, values, write_parquet
from tests.traffic import record_calls, count_rows_by_partition


@pytest.mark.parametrize("users", [800, 2400])
def test_partition_size_stays_bounded_as_user_count_grows(
    spark, tmp_path, monkeypatch, users
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    write_parquet(
        tmp_path / "shop_events.parquet", [make_click(0, user) for user in range(users)]
    )
    link_spans_calls = record_calls(monkeypatch, weekly, "link_spans")

    report_df = audience.wau_by_segment(spark, str(tmp_path))

    assert values(report_df, "wau_users", "wau_sessions") == [(users, users)] * 4
    assert max(count_rows_by_partition(link_spans_calls[0][-1]).values()) <= 200
