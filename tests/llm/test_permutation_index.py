import math

import numpy as np
import pytest

from clickloom.llm import queries
from clickloom.llm.permutation_index import build_index, search
from tests.llm.corpus import table
from tests.rows import values

COLUMNS = "vec_id long, embedding array<float>"


def recall(result_df, vectors, k=20):
    """Return recall@k, asserting that scores are exact and each query's results are in rank order."""
    hits, query_ids = 0, range(0, len(vectors), 20)
    results = np.array(values(result_df)).reshape(len(query_ids), k, 4)
    for query_id, (result_query_ids, ranks, ids, scores) in zip(
        query_ids, results.transpose(0, 2, 1)
    ):
        dot_products = np.where(
            np.arange(len(vectors)) == query_id, -math.inf, vectors @ vectors[query_id]
        )
        assert set(result_query_ids) == {query_id} and ranks.tolist() == list(
            range(1, k + 1)
        )
        assert (
            np.allclose(scores, dot_products[ids.astype(int)], rtol=1e-12)
            and (np.diff(scores) <= 0).all()
        )
        hits += np.isin(ids, np.argsort(-dot_products, kind="stable")[:k]).sum()
    return hits / (len(query_ids) * k)


@pytest.mark.parametrize(
    "shape",
    [
        pytest.param(
            lambda points, rng: points * rng.lognormal(0, 0.5, (len(points), 1)),
            id="any lengths",
        ),
        pytest.param(lambda points, rng: points + 3, id="narrow cone"),
        pytest.param(
            lambda points, rng: np.where(
                rng.random((3_000, 1)) < 1 / 3, points[0], points
            ),
            id="copies",
        ),
    ],
)
def test_recall_is_at_least_90_percent_across_shards(spark, shape):
    rng = np.random.default_rng(0)
    vectors = shape(rng.normal(size=(3_000, 32)), rng).astype(np.float32).astype(float)
    embeddings_df = table(spark, list(enumerate(vectors.tolist())), COLUMNS)
    index = build_index(embeddings_df, shard_vectors=1_500)
    result_df = search(
        index, embeddings_df.filter("vec_id % 20 = 0"), 20, block_queries=99
    )
    assert recall(result_df, vectors) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        *[(13, [2.0, 1.0])] * 2,
        (12, [2.0, 1.0]),
        (11, [-1.0, 0.0]),
        (11, [-3.0, 0.0]),
    ]
    embeddings_df = table(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [9.0, 9.0])], COLUMNS
    )
    result_df = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id <= 10"), neighbours=20
    )
    assert values(result_df) == [(10, 1, 12, 2.0), (10, 2, 13, 2.0), (10, 3, 11, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    embeddings_df = table(spark, rows, COLUMNS)
    assert (
        values(search(build_index(embeddings_df), embeddings_df, neighbours=20)) == []
    )


def test_query_recall_is_at_least_97_percent(spark, large_data):
    vectors = np.array(
        [row[1] for row in values(queries.read_corpus(spark, large_data, "embeddings"))]
    )
    assert recall(queries.nearest_neighbours(spark, large_data), vectors) >= 0.97
