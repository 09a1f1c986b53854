"""Dictionary-encoded document blocks, and scatter-gather lookups against sharded tables.

A table of all words or n-grams in a corpus does not fit on one machine, and joining it with one row per
word would shuffle many times the corpus size. Instead, each block of documents sends each shard one
compressed request with its *distinct* keys and gets one reply. Even a hot key is sent only once per block.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickloom.llm.arrays import (
    delta_encode,
    is_run_start,
    lengths_to_offsets,
    compress_arrays,
    rank_rows,
    decompress_arrays,
)
from clickloom.llm.columns import select_id_and_text
from clickloom.llm.tasks import Columns, map_groups, map_partitions, map_texts
from clickloom.operators.skew import shuffle_partitions
from clickloom.sources.scratch import ScratchSpace

Arrays = list[np.ndarray]

BLOCKS = "block long, data binary"
MESSAGES = "block long, shard int, data binary"

# Above this many shards, tasks process multiple shards sequentially.
MAX_SHARD_TASKS = 100_000

# Parquet options for multi-megabyte, pre-compressed rows. Row groups are read in full, so keep them small.
PACKED_ROWS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class WordBlock(NamedTuple):
    """A batch of documents, ASCII-lower-cased and split on ASCII whitespace. Words are identified by 64-bit hashes."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    hash_gaps: np.ndarray

    @classmethod
    def of(cls, doc_ids: pa.Array, texts: pa.Array) -> "WordBlock":
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = pc.dictionary_encode(tokens.values.filter(is_word).cast(pa.binary()))
        hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        unique_indices, ranks = rank_rows([hashes])
        lengths = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
        return cls(
            doc_ids.to_numpy(),
            lengths,
            ranks[encoded.indices.to_numpy()],
            delta_encode(hashes[unique_indices]),
        )

    @property
    def hashes(self) -> np.ndarray:
        """The distinct word hashes in ascending order. `words` holds indices into this array, in document order."""
        return np.cumsum(self.hash_gaps)


def store_word_blocks(
    scratch: ScratchSpace, documents: DataFrame
) -> tuple[DataFrame, int, int]:
    """Store documents as compressed `WordBlock`s and return the table, document count and word count.

    Hashes go in a separate `dictionary` column, so a step can prune either that column or `data`.
    """

    def encode_block(batch: pa.RecordBatch) -> Columns:
        block = WordBlock.of(batch["doc_id"], batch["text"])
        return (
            [len(block.doc_ids)],
            [len(block.words)],
            [compress_arrays(*block[:-1])],
            [compress_arrays(block.hash_gaps)],
        )

    blocks = map_texts(
        select_id_and_text(documents),
        encode_block,
        "documents long, words long, data binary, dictionary binary",
    )
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    stored, metrics = scratch.store_and_measure(
        blocks, documents=F.sum("documents"), words=F.sum("words")
    )
    return stored, metrics["documents"] or 0, metrics["words"] or 0


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair, using the SplitMix64 constants and shifts."""
    mixed = left.astype(np.uint64, copy=False) * np.uint64(
        0x9E3779B97F4A7C15
    ) + right.astype(np.uint64, copy=False)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so that sorted hashes are also sorted by shard."""
    return (((hashes >> 32) * np.uint64(num_shards)) >> 32).astype(np.int64)


def split_by_shard(
    shard_ids: np.ndarray, *columns: np.ndarray
) -> Iterator[tuple[int, Arrays]]:
    """Split columns into one message per shard. The input must already be sorted by `shard_ids`."""
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(shard_ids)), len(shard_ids)]
    ):
        yield int(shard_ids[start]), [column[start:end] for column in columns]


def build_message_rows(
    sender_id: int, messages: Iterable[tuple[int, Arrays]]
) -> Columns:
    payloads = {shard_id: compress_arrays(*arrays) for shard_id, arrays in messages}
    return [sender_id] * len(payloads), list(payloads), list(payloads.values())


def scatter(
    blocks: DataFrame, build_requests: Callable[[Arrays], Iterable[tuple[int, Arrays]]]
) -> DataFrame:
    """Apply `build_requests` to each block, producing at most one message per block and shard."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_id, arrays in _unpack_rows(batches, "block"):
            yield build_message_rows(block_id, build_requests(arrays))

    return map_partitions(blocks, process_partition, MESSAGES)


def map_shards(
    messages: DataFrame,
    num_shards: int,
    process_shard: Callable[[int, Iterator[tuple[int, Arrays]]], Iterable[Columns]],
    schema: str = MESSAGES,
) -> DataFrame:
    """Call `process_shard` once per shard with its id and (block id, message) pairs, even if it has no messages."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_id, rows in groupby(
            _unpack_rows(batches, "shard", "block"), lambda row: row[0]
        ):
            yield from process_shard(
                shard_id, ((block_id, arrays) for _, block_id, arrays in rows if arrays)
            )

    all_shards = messages.sparkSession.range(num_shards, numPartitions=1).select(
        F.col("id").cast("int").alias("shard")
    )
    num_tasks = min(num_shards, MAX_SHARD_TASKS)
    partitioned = messages.unionByName(
        all_shards, allowMissingColumns=True
    ).repartitionById(num_tasks, F.col("shard") % num_tasks)
    return map_partitions(
        (
            partitioned
            if num_tasks == num_shards
            else partitioned.sortWithinPartitions("shard")
        ),
        process_partition,
        schema,
    )


def reply_in_batches(
    shard_id: int,
    messages: Iterator[tuple[int, Arrays]],
    lookup: Callable[[Arrays], Arrays],
    keys_per_batch: float,
) -> Iterator[Columns]:
    """Batch messages until they reach `keys_per_batch` keys, call `lookup`, and split its per-key results into replies."""
    while True:
        block_ids, requests, offsets = [], [], [0]
        while offsets[-1] < keys_per_batch and (message := next(messages, None)):
            block_ids.append(message[0])
            requests.append(message[1])
            offsets.append(offsets[-1] + len(message[1][0]))
        if not block_ids:
            return
        requests = [np.concatenate(parts) for parts in zip(*requests)]
        results = lookup(requests)
        yield block_ids, [shard_id] * len(block_ids), [
            compress_arrays(*(part[a:b] for part in results))
            for a, b in pairwise(offsets)
        ]


def gather(
    blocks: DataFrame,
    replies: DataFrame,
    process_block: Callable[[int, Arrays, Arrays], Columns],
    schema: str,
) -> DataFrame:
    """Call `process_block` with each block's id, its arrays, and its replies concatenated in shard order.

    A block that sent no requests gets an empty list of replies.
    """

    def process_group(group: pa.Table) -> Columns:
        (block_id, block_arrays), *reply_rows = _unpack_rows(
            group.sort_by("shard").to_batches(), "block"
        )
        return process_block(
            block_id,
            block_arrays,
            [
                np.concatenate(parts)
                for parts in zip(*(arrays for _, arrays in reply_rows))
            ],
        )

    combined = blocks.withColumn("shard", F.lit(-1)).unionByName(
        replies, allowMissingColumns=True
    )
    return map_groups(
        combined,
        ["block"],
        process_group,
        schema,
        shuffle_partitions(blocks.sparkSession),
    )


def _unpack_rows(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[tuple]:
    """Yield each row's `keys` values, followed by a list of the arrays decompressed from its binary columns."""
    for batch in batches:
        binary_columns = [
            column
            for column in batch.columns
            if column.type in (pa.binary(), pa.large_binary())
        ]
        for key_values, blobs in zip(
            zip(*(batch[key].to_pylist() for key in keys)), zip(*binary_columns)
        ):
            yield *key_values, [
                array
                for blob in blobs
                if blob.is_valid
                for array in decompress_arrays(blob.as_buffer())
            ]
