"""Build each document's set of word shingles, ordered by ascending corpus frequency.

Words are split on ASCII whitespace, with A-Z lowercased. Each shingle is identified by a 64-bit hash.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.arrays import (
    binary_column,
    delta_encode,
    is_run_start,
    list_column,
    lengths_to_offsets,
    segment_ids,
    ragged_range,
    rank_rows,
)
from clickloom.llm.tasks import Columns, compute_task_count
from clickloom.llm.word_blocks import (
    Arrays,
    WordBlock,
    reply_in_batches,
    map_shards,
    split_by_shard,
    gather,
    combine_hashes,
    scatter,
    assign_shards,
    store_word_blocks,
)
from clickloom.sources.scratch import ScratchSpace

# Approximate number of words per shingle-counting task.
WORDS_PER_SHARD = 2_000_000

# Shingles are counted by a truncated hash with this many more bits than are needed to index them all.
# About one in a thousand collides, which overestimates its frequency but does not affect correctness.
SPARE_BITS = 10

_SHINGLE_SETS_SCHEMA = "doc_id long, n_shingles long, n_shared long, anchor long, prefix array<long>, shared binary"


def store_shingle_sets(
    scratch: ScratchSpace, documents: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Materialize each row's `doc_id`, `n_shingles`, and the shingle data for a similarity join at `threshold`.

    `shared` holds the `n_shared` shingles that occur more than once in the corpus, rarest first, and
    `anchor` is their minimum hash. `prefix` is the prefix filter: any similar set must contain one of its
    shingles. A row with an empty prefix cannot match another, so its `anchor` is null and `shared` is empty.
    """
    blocks, _, num_words = store_word_blocks(scratch, documents)
    num_shards = compute_task_count(documents.sparkSession, num_words, WORDS_PER_SHARD)
    dropped_bits = max(64 - num_words.bit_length() - SPARE_BITS, 0)

    def emit_partial_counts(arrays: Arrays) -> Iterator[tuple[int, Arrays]]:
        hashes, counts = np.unique(
            shingle_hashes(WordBlock(*arrays), shingle_words)[0], return_counts=True
        )
        for shard, (keys, shard_counts) in split_by_shard(
            assign_shards(hashes, num_shards), hashes >> dropped_bits, counts
        ):
            yield shard, [delta_encode(keys), shard_counts.astype(np.uint32)]

    def build_block_sets(_: int, arrays: Arrays, replies: Arrays) -> Columns:
        frequency_codes = replies[0] if replies else np.empty(0, np.uint8)
        return _build_ordered_sets(
            WordBlock(*arrays), frequency_codes, shingle_words, threshold
        )

    replies = scratch.store(
        map_shards(
            scatter(blocks, emit_partial_counts),
            num_shards,
            _reply_with_frequency_codes,
        )
    )
    shingle_sets = scratch.store(
        gather(blocks, replies, build_block_sets, _SHINGLE_SETS_SCHEMA)
    )
    scratch.free(blocks, replies)
    return shingle_sets


def shingle_hashes(
    block: WordBlock, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in document order, including duplicates, and the shingle count per document."""
    counts = np.maximum(block.lengths - shingle_words + 1, np.minimum(block.lengths, 1))
    padded_lengths = np.maximum(block.lengths, shingle_words)
    offsets = lengths_to_offsets(padded_lengths)
    word_hashes = np.zeros(offsets[-1] + shingle_words, np.uint64)
    word_hashes[ragged_range(offsets[:-1], block.lengths)] = block.hashes[block.words]
    hashes = word_hashes[: offsets[-1]]
    for shift in range(1, shingle_words):
        hashes = combine_hashes(hashes, word_hashes[shift : offsets[-1] + shift])
    return hashes[ragged_range(offsets[:-1], counts)], counts


def _reply_with_frequency_codes(
    shard: int, messages: Iterator[tuple[int, Arrays]]
) -> Iterator[Columns]:
    """Reply to each block with a one-byte, log-scaled corpus frequency per shingle. A count of 1 encodes as 0."""

    def compute_frequency_codes(request_arrays: Arrays) -> Arrays:
        keys, counts = request_arrays
        key_ranks = rank_rows([keys - keys.min()])[1]
        return [
            np.ceil(4 * np.log2(np.bincount(key_ranks, counts))).astype(np.uint8)[
                key_ranks
            ]
        ]

    requests = (
        (block_id, [np.cumsum(deltas), counts])
        for block_id, (deltas, counts) in messages
    )
    return reply_in_batches(shard, requests, compute_frequency_codes, math.inf)


def _build_ordered_sets(
    block: WordBlock,
    frequency_codes: np.ndarray,
    shingle_words: int,
    threshold: Fraction,
) -> Columns:
    hashes, counts = shingle_hashes(block, shingle_words)
    first_indices, hash_ranks = rank_rows([hashes])
    # Pack a composite key so that a single sort orders shingles by document, then frequency code, then hash.
    keys = np.sort(
        segment_ids(counts) << 40
        | frequency_codes[hash_ranks].astype(np.int64) << 32
        | hash_ranks
    )
    keys = keys[is_run_start(keys)]
    doc_start_keys = np.arange(len(counts) + 1) << 40
    doc_offsets = np.searchsorted(keys, doc_start_keys)
    first_shared = np.searchsorted(keys, doc_start_keys[:-1] | 1 << 32)
    set_sizes = np.diff(doc_offsets)
    shared_sizes = doc_offsets[1:] - first_shared

    min_overlap = -(-set_sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = np.clip(shared_sizes - min_overlap + 1, 0, shared_sizes)
    is_candidate = prefix_sizes > 0
    shared_sizes *= is_candidate
    shared_hashes = hashes.view(np.int64)[
        first_indices[keys[ragged_range(first_shared, shared_sizes)] & 0xFFFFFFFF]
    ]
    shared_starts = lengths_to_offsets(shared_sizes)[:-1]
    anchors = np.zeros(len(set_sizes), np.int64)
    anchors[is_candidate] = np.minimum.reduceat(
        shared_hashes, shared_starts[is_candidate]
    )
    prefixes = list_column(
        shared_hashes[ragged_range(shared_starts, prefix_sizes)], prefix_sizes
    )
    anchors = pa.array(anchors, mask=~is_candidate)
    return (
        block.doc_ids,
        set_sizes,
        shared_sizes,
        anchors,
        prefixes,
        binary_column(shared_hashes, shared_sizes),
    )
