"""Exact nearest neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from clickloom.llm.arrays import is_run_start, ragged_range

BLOCK_SIZE = 64

# Number of blocks with the highest upper bounds that are scored first, to establish the pruning threshold.
INITIAL_BLOCKS = 4


class BlockMaxIndex:
    """Inverted index of vectors with positive weights, with posting lists split into blocks of consecutive vectors.

    Each block of a posting list stores its maximum weight. Summed over a query's terms, the weighted maxima
    give an upper bound on the inner product with any vector in the block, so most blocks can be skipped.
    """

    def __init__(
        self,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ):
        """Build the index from postings: a vector id and a term id for each non-zero weight."""
        order = np.lexsort((vector_ids, terms))
        self._vectors = vector_ids[order].astype(np.int32)
        self._weights = weights[order]
        terms = terms[order]
        blocks = self._vectors // BLOCK_SIZE
        starts = np.flatnonzero(is_run_start(terms) | is_run_start(blocks))
        self._starts = starts
        self._sizes = np.diff(starts, append=len(terms))
        self._blocks = blocks[starts]
        self._maxima = np.maximum.reduceat(self._weights, starts)
        self._lists = np.searchsorted(terms[starts], np.arange(term_count + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` vectors by positive inner product. Ties go to the lowest id."""
        list_sizes = self._lists[terms + 1] - self._lists[terms]
        entries = ragged_range(self._lists[terms], list_sizes)
        weights = np.repeat(weights, list_sizes)
        blocks = self._blocks[entries]
        upper_bounds = np.bincount(blocks, weights * self._maxima[entries])
        is_initial = np.zeros(len(upper_bounds), bool)
        is_initial[np.argsort(-upper_bounds, kind="stable")[:INITIAL_BLOCKS]] = True

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        for block_mask in (is_initial, ~is_initial):
            threshold = scores[-1] if len(top_ids) == k else 0.0
            should_score = (block_mask & (upper_bounds >= threshold))[blocks]
            if should_score.any():
                candidate_ids, candidate_scores = self._products(
                    entries[should_score], weights[should_score], k
                )
                top_ids = np.append(top_ids, candidate_ids)
                scores = np.append(scores, candidate_scores)
                top_indices = np.lexsort((top_ids, -scores))[:k]
                top_ids = top_ids[top_indices]
                scores = scores[top_indices]
        return top_ids, scores

    def _products(
        self, entries: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of the top `k` vectors in the blocks of `entries`, including ties."""
        sizes = self._sizes[entries]
        postings = ragged_range(self._starts[entries], sizes)
        blocks, block_indices = np.unique(self._blocks[entries], return_inverse=True)
        local_ids = (
            np.repeat(block_indices * BLOCK_SIZE, sizes)
            + self._vectors[postings] % BLOCK_SIZE
        )
        scores = np.bincount(
            local_ids, np.repeat(weights, sizes) * self._weights[postings]
        )
        top_indices = np.flatnonzero((scores > 0) & (scores >= np.sort(scores)[-k:][0]))
        return (
            blocks[top_indices // BLOCK_SIZE] * BLOCK_SIZE + top_indices % BLOCK_SIZE,
            scores[top_indices],
        )
