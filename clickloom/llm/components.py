"""Connected components of a document graph."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.tasks import Columns, map_partitions
from clickloom.operators.identity import connected_components
from clickloom.sources.scratch import ScratchSpace

# Approximate number of edges a task contracts at a time (16 MB).
LINKS_PER_TASK = 1_000_000


def store_component_roots(scratch: ScratchSpace, edges_df: DataFrame) -> DataFrame:
    """Reduce `high`-`low` edges to one edge from each non-root id to its root, the smallest id in its component.

    Each partition first contracts its own edges into star graphs, so few cluster-wide iterations are needed.
    """
    edges_df = scratch.store(edges_df)
    roots_df = connected_components(
        map_partitions(edges_df, _contract_partition, "high long, low long")
    )
    scratch.free(edges_df)
    return roots_df


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffered_batches, edge_count = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        edge_count += len(batch)
        if edge_count >= LINKS_PER_TASK:
            yield from _find_roots(buffered_batches)
            buffered_batches, edge_count = [], 0
    yield from _find_roots(buffered_batches)


def _find_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Find roots with union-find: attach each edge's larger root to the smaller and compress paths until convergence."""
    edge_arrays = [np.column_stack([batch["high"], batch["low"]]) for batch in batches]
    ids, edges = np.unique(
        np.vstack([np.empty((0, 2), np.int64), *edge_arrays]), return_inverse=True
    )
    roots = np.arange(len(ids))
    edges = edges.reshape(-1, 2)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = ids[roots] != ids
    yield ids[is_non_root], ids[roots[is_non_root]]
