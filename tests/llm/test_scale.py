"""Scalability tests for large, skewed corpora: computational complexity and load balancing across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickloom.llm import jaccard_join, queries, tasks
from clickloom.llm.__main__ import main
from clickloom.llm.columns import with_shuffled_running_total
from tests.llm.corpus import generate_text, table
from tests.rows import values


def test_clustering_many_near_duplicates_scales_linearly(spark, monkeypatch):
    original_verified = jaccard_join._verified
    tile_row_counts = []

    def verified_spy(tiles_df, overlap):
        tile_row_counts.append(tiles_df.count())
        return original_verified(tiles_df, overlap)

    monkeypatch.setattr(jaccard_join, "_verified", verified_spy)
    text = generate_text(0, 100)
    near_duplicates_df = table(
        spark, [(doc_id, f"{text} end{doc_id % 500}") for doc_id in range(2_000)]
    )

    components_df = jaccard_join.find_similar_components(
        near_duplicates_df, block_documents=16
    )

    assert values(components_df, "component_id") == [0] * 2_000
    assert sum(tile_row_counts) < 4 * 2_000


def test_running_total_distributes_skewed_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    skewed_df = session.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, 1 + id % 100) AS source"
    )

    totals_df = with_shuffled_running_total(
        skewed_df, "ahead", F.lit(1), "source", ["id"]
    )
    rows = totals_df.withColumn("task", F.spark_partition_id()).collect()

    assert sorted(row.ahead for row in rows if row.source == 0) == list(range(10_000))
    assert max(Counter(row.task for row in rows).values()) < 30_000 / 10


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.chat_perspectives])
def test_native_operators_do_not_require_python_on_executors(
    spark, small_data, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(
        tasks,
        "ship_library",
        lambda _: pytest.fail("the operator runs Python in its tasks"),
    )
    main([query.__name__, "--data-dir", small_data, "--output", f"{tmp_path}/result"])
    assert not spark.read.parquet(f"{tmp_path}/result").isEmpty()
