"""An Elias-Fano trie that stores one shard of an n-gram model (Pibiri and Venturini, 2017).

Level k lists the distinct k-grams in sorted order, so a node's children form a contiguous range in the
next level and the pointers to those ranges are monotonic. Each node is stored as its word id plus the
last value of the preceding range. This makes the whole level monotonic too, so looking up a child is a
successor search for the word id plus its context's base offset.

Probabilities are smoothed by interpolated absolute discounting:

    P(word | context) = share(context, word) + backoff(context) * P(word | context without its first word)
    share = (count(context, word) - discount) / count(context)
    backoff = discount * distinct words after the context / count(context)

Shares (discounted probabilities) and backoff weights are quantised to one byte each.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from clickloom.llm import elias_fano
from clickloom.llm.arrays import is_run_start, lengths_to_offsets
from clickloom.llm.elias_fano import EliasFano

# Sentinel word id for unknown words and for padding an n-gram past the end of its text.
NO_WORD = 0

# Code c decodes to 2 ** -(c / 36) ** 2, which is most precise near 1 and reaches 2 ** -49. The last code decodes to 0.
_QUANTISATION_STEPS = 36
CERTAIN, IMPOSSIBLE = 0, 255
CODE_TO_PROBABILITY = np.append(
    2.0 ** -((np.arange(IMPOSSIBLE) / _QUANTISATION_STEPS) ** 2), 0.0
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map positive probabilities to their nearest codes. The scale is fixed, so sharding does not affect scores."""
    return np.minimum(
        np.rint(_QUANTISATION_STEPS * np.sqrt(-np.log2(probabilities))), IMPOSSIBLE - 1
    ).astype(np.uint8)


def build_trie(
    grams: Sequence[np.ndarray],
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    discount: float,
) -> dict[str, np.ndarray]:
    """Build the trie arrays from distinct, sorted n-grams in columnar form.

    N-grams that share their first two words must all be in the same shard. Other n-grams with the same first
    word may be in other shards, so `first_word_counts` gives that word's corpus-wide count for each n-gram.
    """
    arrays = {}
    cumulative_counts = lengths_to_offsets(counts)
    is_new_prefix = np.zeros(len(counts), bool)
    parent_rows = np.zeros(1, np.int64)
    parent_counts = None
    for level, column in enumerate(grams, start=1):
        is_new_prefix |= is_run_start(column)
        rows = np.flatnonzero(is_new_prefix)
        node_counts = (
            np.diff(cumulative_counts[np.append(rows, len(counts))])
            if level > 1
            else first_word_counts[rows]
        )
        is_node = column[rows] != NO_WORD
        rows = rows[is_node]
        node_counts = node_counts[is_node]

        pointers = np.append(np.searchsorted(rows, parent_rows), len(rows))
        num_children = np.diff(pointers)
        word_ids = column[rows].astype(np.int64)
        has_children = num_children > 0
        base_offsets = lengths_to_offsets(word_ids[pointers[1:][has_children] - 1])[:-1]
        arrays[f"words{level}"] = elias_fano.encode(
            word_ids + np.repeat(base_offsets, num_children[has_children])
        )
        arrays[f"pointers{level}"] = elias_fano.encode(pointers)
        if level > 1:
            arrays[f"shares{level}"] = quantise(
                (node_counts - discount) / np.repeat(parent_counts, num_children)
            )
        if level > 2:
            arrays[f"backoffs{level}"] = quantise(
                np.where(has_children, discount * num_children / parent_counts, 1.0)
            )
        parent_rows, parent_counts = rows, node_counts
    return arrays


class NgramTrie:
    """Searches the arrays returned by `build_trie` in place."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._arrays = arrays
        self._sequences = {
            name: EliasFano(arrays[name])
            for name in arrays
            if name.startswith(("words", "pointers"))
        }

    def look_up(self, grams: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return each n-gram's codes: the share of its second word, then the backoff and share of each later word."""
        codes, num_ngrams = [], len(grams[0])
        matched_rows, nodes = np.arange(num_ngrams), np.zeros(num_ngrams, np.int64)

        def append_codes(name: str, default_code: int) -> None:
            codes.append(np.full(num_ngrams, default_code, np.uint8))
            codes[-1][matched_rows] = self._arrays[name][nodes]

        for level, column in enumerate(grams, start=1):
            if level > 2:
                append_codes(f"backoffs{level}", CERTAIN)
            children, exists = self._children(level, nodes, column[matched_rows])
            matched_rows, nodes = matched_rows[exists], children[exists]
            if level > 1:
                append_codes(f"shares{level}", IMPOSSIBLE)
        return codes

    def _children(
        self, level: int, parents: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child node in `level` for each (parent, word) pair, and a mask of which children exist."""
        pointers = self._sequences[f"pointers{level}"]
        values = self._sequences[f"words{level}"]
        is_new_parent = is_run_start(parents)
        contexts = parents[is_new_parent]
        context_indices = np.cumsum(is_new_parent) - 1
        starts, ends = pointers[np.append(contexts, contexts + 1)].reshape(2, -1)
        base_offsets = np.zeros(len(contexts), np.int64)
        base_offsets[starts > 0] = values[starts[starts > 0] - 1]
        nodes, is_match = values.successor(base_offsets[context_indices] + word_ids)
        return nodes, is_match & (nodes < ends[context_indices]) & (word_ids != NO_WORD)
