import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from clickloom.llm import components, jaccard_join, queries
from clickloom.llm.jaccard_join import count_links, find_similar_components
from clickloom.sources.scratch import ScratchSpace
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    sql_result,
    table,
    drop_null_ids,
    split_words,
)
from tests.rows import values


def reference_similar_pairs(rows, width, threshold):
    """Compare all pairs by brute force. Return each document's (ID, shingle count) and the similar index pairs."""
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in (split_words(text) for _, text in drop_null_ids(rows))
    ]
    links = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap >= Fraction(str(threshold)) * (len(left) + len(right) - overlap)
    ]
    return [
        (row[0], len(shingles))
        for row, shingles in zip(drop_null_ids(rows), shingle_sets)
    ], links


def reference_components(rows, width, threshold):
    documents, links = reference_similar_pairs(rows, width, threshold)
    root_by_id = {doc_id: doc_id for doc_id, _ in documents}
    for link in links:
        low, high = sorted(root_by_id[documents[index][0]] for index in link)
        root_by_id = {
            doc_id: low if root == high else root for doc_id, root in root_by_id.items()
        }
    return sorted(
        (doc_id, shingle_count, root_by_id[doc_id])
        for doc_id, shingle_count in documents
    )


def generate_near_duplicates(seed, count):
    """Generate clusters of texts by mutating earlier ones, so many pairs fall just above or below a threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed + cluster, 45).split() for cluster in range(3)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2])):
            start = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
            words[start : start + rng.randrange(3)] = rng.choices(
                ["x", "y", "z"], k=rng.randrange(3)
            )
        texts.append(words)
    return list(zip(rng.sample(range(100, 10_000), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "threshold", "block_documents"),
    [(4, 0.85, 3), (5, 0.8, 512), (2, 0.9, 1)],
)
def test_components_match_brute_force(spark, width, threshold, block_documents):
    rows = [
        *EDGE_CASE_ROWS,
        (50, generate_text(0, 29_900)),
        *generate_near_duplicates(width, 250),
    ]
    actual = values(
        find_similar_components(table(spark, rows), width, threshold, block_documents)
    )
    assert actual == reference_components(rows, width, threshold)
    assert 20 < len({component for _, _, component in actual}) < 200


@pytest.mark.parametrize(
    ("width", "threshold", "block_documents"), [(4, 0.85, 3), (5, 0.8, 512)]
)
def test_link_counts_match_brute_force(spark, width, threshold, block_documents):
    # Each variant meets the similarity threshold with the shared base text, but not with the other variants.
    variants = [
        (
            60 + n,
            f"{generate_text(99, 43)} {' '.join(f'own{n}.{i}' for i in range(6 * bool(n)))}",
        )
        for n in range(4)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (50, generate_text(0, 29_900)),
        *variants,
        *generate_near_duplicates(width, 250),
    ]
    documents, links = reference_similar_pairs(rows, width, threshold)
    link_counts = Counter(index for link in links for index in link)
    actual = values(count_links(table(spark, rows), width, threshold, block_documents))
    assert actual == sorted(
        (*document, link_counts[index]) for index, document in enumerate(documents)
    )


def test_count_links_compares_one_representative_of_exact_duplicates(
    spark, monkeypatch
):
    original_in_blocks = jaccard_join._in_blocks
    input_counts = []

    def spy_in_blocks(shingle_sets, block_documents):
        input_counts.append(shingle_sets.count())
        return original_in_blocks(shingle_sets, block_documents)

    monkeypatch.setattr(jaccard_join, "_in_blocks", spy_in_blocks)
    result_df = count_links(
        table(spark, list(enumerate([generate_text(0, 50)] * 3_000)))
    )
    assert (values(result_df, "n_links"), input_counts) == ([2_999] * 3_000, [1])


@pytest.mark.parametrize("links_per_task", [0, components.LINKS_PER_TASK])
def test_component_roots_are_independent_of_links_per_task(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(0).sample(range(-5, 20), 25)
    links = table(
        spark, [*pairwise(chain), (50, 51), (51, 50), (60, 60)], "high long, low long"
    )
    with ScratchSpace(spark, "links") as scratch:
        actual = values(components.store_component_roots(scratch, links))
    assert actual == [*((node, -5) for node in range(-4, 20)), (51, 50)]


def test_contracts_links_in_parallel_and_merges_components_across_partitions(
    spark, monkeypatch
):
    original_map_partitions = components.map_partitions
    partition_counts = []

    def spy_map_partitions(df, func, schema):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_map_partitions(df, func, schema)

    monkeypatch.setattr(components, "map_partitions", spy_map_partitions)
    links = spark.range(400, numPartitions=4).selectExpr("id + 1 AS high", "id AS low")
    with ScratchSpace(spark, "links") as scratch:
        assert values(components.store_component_roots(scratch, links)) == [
            (node, 0) for node in range(1, 401)
        ]
    assert min(partition_counts) > 1


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(1, words[:20]), (2, words[:17]), (3, words[100:200]), (4, words[100:184])]
    result_df = find_similar_components(
        table(spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in rows]), 1, 0.85
    )
    assert values(result_df) == [(1, 20, 1), (2, 17, 1), (3, 100, 3), (4, 84, 4)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None), (3, " ")]])
def test_null_and_blank_texts_have_no_links(spark, rows):
    assert values(find_similar_components(table(spark, rows))) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]
    assert values(count_links(table(spark, rows))) == [
        (doc_id, 0, 0) for doc_id, _ in rows
    ]


def test_query_matches_reference_sql(spark, medium_data):
    actual = values(queries.near_duplicates(spark, medium_data))
    assert_same_rows(actual, sql_result(medium_data, queries.NEAR_DUPLICATES_SQL))
