import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickloom.llm import queries
from clickloom.llm.columns import select_id_and_text
from clickloom.llm.exact_dedup import find_exact_duplicates, with_chunks
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    generate_text,
    sql_result,
    table,
    drop_null_ids,
)
from tests.rows import values

LONG_TEXT = generate_text(0, 30_000)
ROWS = [
    *EDGE_CASE_ROWS,
    (20, LONG_TEXT.upper()),
    (21, LONG_TEXT + "."),
    (22, "a. b. a."),
    (23, "a. a. b."),
    (24, "a. b."),
]


def reference_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in drop_null_ids(rows):
        ids_by_text[ascii_lower(text)].append(doc_id)
    return sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("rows", [ROWS, []])
def test_exact_dedup_ignores_only_ascii_case(spark, rows):
    assert values(
        find_exact_duplicates(table(spark, rows))
    ) == reference_exact_duplicates(rows)


def test_distinguishes_chunks_with_colliding_fingerprints(spark):
    result_df = find_exact_duplicates(
        table(spark, ROWS),
        phrases_per_chunk=1,
        fingerprint=lambda chunk: F.length(chunk) % 3,
    )
    assert values(result_df) == reference_exact_duplicates(ROWS)


def test_chunking_is_lossless_and_insertions_affect_only_nearby_chunks(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, generate_text(1, 5_000)),
        (31, "new start " + generate_text(1, 5_000)),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in with_chunks(select_id_and_text(table(spark, rows))).collect()
    }
    assert all("".join(row.chunks) == row.text for row in rows_by_id.values())
    assert (
        len(rows_by_id[30].chunks) > 20
        and rows_by_id[30].chunks[1:] == rows_by_id[31].chunks[1:]
    )


def test_query_matches_reference_sql(spark, medium_data):
    actual = values(queries.exact_duplicates(spark, medium_data))
    assert_same_rows(actual, sql_result(medium_data, queries.EXACT_DUPLICATES_SQL))
