"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranking of its nearest pivots and is added to each of those pivots' inverted
files. Vectors with similar directions have similar pivot rankings, so a search orders candidates by
Spearman's footrule distance between rankings, reading only the inverted files of the query's own pivots.
The top candidates are then reranked by exact inner product.

The index is partitioned into shards of bounded size, each with its own inverted files, so popular pivots and
duplicate vectors cannot cause skew. Each query block is joined with every shard, and only the top results
from each shard are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import delta_encode, compress_arrays, decompress_arrays
from clickloom.llm.tasks import Columns, map_groups, map_partitions, compute_task_count
from clickloom.llm.word_blocks import PACKED_ROWS
from clickloom.operators.skew import top_per_group
from clickloom.sources.scratch import ScratchSpace

PIVOTS = 1_024
NEAREST_PIVOTS = 128
SHARD_VECTORS = 8_192
BLOCK_QUERIES = 1_024

# In each shard, a query starts by reranking INITIAL_CANDIDATES_PER_NEIGHBOUR vectors per requested neighbour.
# It continues until the newer half of the reranked candidates contains at most CONVERGENCE_FRACTION of the
# top results, measured over at least MIN_CONVERGENCE_NEIGHBOURS results.
INITIAL_CANDIDATES_PER_NEIGHBOUR = 8
CONVERGENCE_FRACTION = 0.05
MIN_CONVERGENCE_NEIGHBOURS = 20

# If sampled directions have a cosine similarity above this threshold, only the first becomes a pivot.
PIVOT_SIMILARITY_THRESHOLD = 0.8

_GROUPS_PER_TASK = 16


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots, as unit vectors, and a materialized table with one row per shard."""

    pivots: np.ndarray
    nearest_pivots: int
    shards: DataFrame
    shard_count: int


def build_index(
    embeddings: DataFrame,
    num_pivots: int = PIVOTS,
    nearest_pivots: int = NEAREST_PIVOTS,
    shard_vectors: int = SHARD_VECTORS,
) -> PermutationIndex:
    """Index every valid (`vec_id`, `embedding`) row. Only pivot selection uses a sample, of `num_pivots` rows.

    A row is invalid if its id is null, or if its vector is null, is all zeros, contains a null or non-finite
    value, or does not have the most common dimension. Rows with the same id count as a single neighbour,
    scored by the nearest of their vectors.
    """
    if not 0 < nearest_pivots <= min(num_pivots, 255):
        raise ValueError(
            f"a vector needs from 1 to 255 of the {num_pivots} pivots, not {nearest_pivots}"
        )
    vectors = _filter_valid_embeddings(embeddings)
    most_common_size = (
        vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    dimensions, num_vectors = most_common_size or (1, 0)
    vectors = vectors.filter(F.size("vector") == dimensions)
    sample = (
        vectors.orderBy(F.xxhash64("id"), "id", "vector").limit(num_pivots).toArrow()
    )
    pivot_vectors = _select_pivots(_to_matrix(sample, dimensions), num_pivots)
    shard_count = max(math.ceil(num_vectors / shard_vectors), 1)
    shards = _build_index_partitions(
        vectors, shard_count, pivot_vectors, nearest_pivots
    ).toDF("shard", "postings")
    with ScratchSpace(
        embeddings.sparkSession, "permutation-index", **PACKED_ROWS
    ) as scratch:
        return PermutationIndex(
            pivot_vectors,
            nearest_pivots,
            scratch.keep(scratch.store(shards)),
            shard_count,
        )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    neighbours: int,
    skip_own_id: bool = True,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each valid query's approximate nearest neighbours as `query_id`, `rank` (from 1), `vec_id` and `score`.

    The score is the exact inner product in double precision, with ties broken by ascending `vec_id`.
    Queries with the same id share one result list. `skip_own_id` excludes rows whose id matches the query's.
    """
    spark = queries.sparkSession
    pivots = index.pivots
    depth = index.nearest_pivots
    vectors = _filter_valid_embeddings(queries).filter(
        F.size("vector") == pivots.shape[1]
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for packed_block, packed_shard in zip(batch["queries"], batch["postings"]):
                query_block = _IndexPartition(packed_block.as_buffer(), pivots)
                shard = _IndexPartition(packed_shard.as_buffer(), pivots)
                yield _rerank_candidates(
                    query_block, shard, depth, neighbours, skip_own_id
                )

    block_count = max(math.ceil(vectors.count() / block_queries), 1)
    query_blocks = _build_index_partitions(vectors, block_count, pivots, depth).toDF(
        "block", "queries"
    )
    num_tasks = compute_task_count(
        spark, block_count * index.shard_count, _GROUPS_PER_TASK
    )
    block_shard_pairs = _replicate_partitions(
        query_blocks, "shard", index.shard_count, num_tasks
    ).join(
        _replicate_partitions(index.shards, "block", block_count, num_tasks).hint(
            "merge"
        ),
        ["block", "shard"],
    )
    candidates = map_partitions(
        block_shard_pairs, search_partition, "query_id long, vec_id long, score double"
    )
    top_candidates = top_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], neighbours
    )
    return top_candidates.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


class _IndexPartition:
    """A decompressed shard or query block: ids in ascending order, vectors, and one inverted file per pivot."""

    def __init__(self, packed: pa.Buffer, pivots: np.ndarray):
        self.ids, values, deltas, self.closeness = decompress_arrays(packed)
        self.vectors = values.reshape(len(self.ids), -1)
        pivot_ids, self.rows = np.divmod(np.cumsum(deltas), len(self.ids))
        self.files = [
            slice(*bounds)
            for bounds in pairwise(
                np.searchsorted(pivot_ids, np.arange(len(pivots) + 1))
            )
        ]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )


def _build_index_partitions(
    vectors: DataFrame, num_partitions: int, pivots: np.ndarray, depth: int
) -> DataFrame:
    """Hash-partition vectors by id and serialize each partition with its inverted files for `_IndexPartition`."""

    def build_partition(table: pa.Table) -> Columns:
        table = table.sort_by("id")
        matrix = _to_matrix(table, pivots.shape[1])
        inverted_files = _build_inverted_files(
            _rank_nearest_pivots(matrix, pivots, depth)
        )
        return [table["part"][0].as_py()], [
            compress_arrays(table["id"].to_numpy(), matrix.ravel(), *inverted_files)
        ]

    keyed_df = vectors.distinct().withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(num_partitions))
    )
    num_tasks = compute_task_count(
        vectors.sparkSession, num_partitions, _GROUPS_PER_TASK
    )
    return map_groups(
        keyed_df, ["part"], build_partition, "part long, data binary", num_tasks
    )


def _replicate_partitions(
    partitions: DataFrame, replica_column: str, num_replicas: int, num_tasks: int
) -> DataFrame:
    replica_ids = F.sequence(
        F.lit(0).cast("long"), F.lit(num_replicas - 1).cast("long")
    )
    return partitions.withColumn(replica_column, F.explode(replica_ids)).repartition(
        num_tasks, "block", "shard"
    )


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), dimensions)


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute each row's L2 norm, scaling first to avoid overflow and underflow when squaring."""
    scale = np.abs(matrix).max(axis=1)
    return scale * np.linalg.norm(matrix / scale[:, None], axis=1)


def _select_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select dissimilar directions from the mean-centred sample, padding with random ones if there are too few.

    Without centring, vectors in a narrow cone would all have nearly the same pivot ranking.
    """
    directions = _normalize_rows(sample)
    directions = directions - directions.mean(axis=0) if len(directions) else directions
    directions = _normalize_rows(directions[directions.any(axis=1)])
    directions = directions[
        ~(np.tril(directions @ directions.T, -1) > PIVOT_SIMILARITY_THRESHOLD).any(
            axis=1
        )
    ]
    return np.vstack(
        [
            directions,
            _normalize_rows(
                np.random.default_rng(0).normal(
                    size=(num_pivots - len(directions), sample.shape[1])
                )
            ),
        ]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _l2_norms(matrix)[:, None]


def _rank_nearest_pivots(
    matrix: np.ndarray, pivots: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indices of each vector's `depth` nearest pivots, nearest first."""
    rankings = []
    for chunk in np.array_split(matrix, math.ceil(len(matrix) / 1024)):
        distances = -(chunk @ pivots.T)
        nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
        rankings.append(
            np.take_along_axis(
                nearest,
                np.argsort(np.take_along_axis(distances, nearest, 1), axis=1),
                1,
            )
        )
    return np.vstack(rankings)


def _build_inverted_files(rankings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return delta-encoded postings sorted by pivot and row, and their closeness, from `depth` (nearest pivot) to 1."""
    num_vectors, depth = rankings.shape
    postings = (rankings * num_vectors + np.arange(num_vectors)[:, None]).ravel()
    order = np.argsort(postings)
    return delta_encode(postings[order]), (depth - order % depth).astype(np.uint8)


def _estimate_scores(
    query_block: _IndexPartition, shard: _IndexPartition, depth: int
) -> Iterator[np.ndarray]:
    """Yield, for each query, a proxy for its inner product with every vector in the shard.

    Pivots outside a vector's nearest `depth` are treated as having rank depth + 1. The footrule distance is then
    depth * (depth + 1), minus twice the smaller closeness at each shared pivot. The estimate is the expected
    distance between unrelated vectors minus this distance, scaled by the vector's L2 norm.
    """
    overlaps = np.zeros((len(query_block.ids), len(shard.ids)), np.int16)
    for query_slice, shard_slice in zip(query_block.files, shard.files):
        flat_indices = (
            query_block.rows[query_slice, None] * len(shard.ids)
            + shard.rows[shard_slice]
        ).ravel()
        overlaps.ravel()[flat_indices] += np.minimum.outer(
            query_block.closeness[query_slice], shard.closeness[shard_slice]
        ).ravel()
    max_footrule = depth * (depth + 1)
    norms = _l2_norms(shard.vectors)
    expected_footrule = max_footrule * (1 - (2 * depth + 1) / (3 * len(shard.files)))
    for query_overlaps in overlaps:
        footrule = max_footrule - 2.0 * query_overlaps
        yield (expected_footrule - footrule) * norms


def _rerank_candidates(
    query_block: _IndexPartition,
    shard: _IndexPartition,
    depth: int,
    neighbours: int,
    skip_own_id: bool,
) -> Columns:
    """Return the nearest distinct ids in the shard, with their scores, for each query id."""
    results = {}
    for query_id, query, estimates in zip(
        query_block.ids.tolist(),
        query_block.vectors,
        _estimate_scores(query_block, shard, depth),
    ):
        rows = np.flatnonzero((shard.ids != query_id) | (not skip_own_id))
        ids, scores = _exact_scores(shard, rows, estimates[rows], query, neighbours)
        if query_id in results:
            ids = np.append(ids, results[query_id][0])
            scores = np.append(scores, results[query_id][1])
        order = np.lexsort((ids, -scores))
        top_indices = order[
            np.sort(np.unique(ids[order], return_index=True)[1])[:neighbours]
        ]
        results[query_id] = ids[top_indices], scores[top_indices]
    ids, scores = zip(*results.values())
    return (
        np.repeat(list(results), list(map(len, ids))),
        np.concatenate(ids),
        np.concatenate(scores),
    )


def _exact_scores(
    shard: _IndexPartition,
    rows: np.ndarray,
    estimates: np.ndarray,
    query: np.ndarray,
    neighbours: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and exact inner products of the `rows` with the highest estimates, including ties.

    The candidate set doubles while its newer half contains more than `CONVERGENCE_FRACTION` of the top results.
    Where the footrule is uninformative, such as within a tight cluster, the set grows until the search is exact.
    """
    ids, scores = np.empty(0, np.int64), np.empty(0)
    while len(rows):
        num_scored = len(ids)
        cutoff = max(
            len(rows)
            - (
                num_scored
                or INITIAL_CANDIDATES_PER_NEIGHBOUR
                * max(neighbours, MIN_CONVERGENCE_NEIGHBOURS)
            ),
            0,
        )
        is_selected = ~(estimates < np.partition(estimates, cutoff)[cutoff])
        # Unlike a matrix product, this sums every row in the same order, so identical vectors get identical scores.
        scores = np.append(
            scores, (shard.vectors[rows[is_selected]] * query).sum(axis=1)
        )
        ids = np.append(ids, shard.ids[rows[is_selected]])
        rows = rows[~is_selected]
        estimates = estimates[~is_selected]
        top_indices = np.argsort(-scores, kind="stable")[
            : max(neighbours, MIN_CONVERGENCE_NEIGHBOURS)
        ]
        if np.mean(top_indices >= num_scored) <= CONVERGENCE_FRACTION:
            break
    return ids, scores
