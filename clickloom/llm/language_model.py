"""Train an n-gram language model on a full corpus and score documents with it.

The model is not pruned, so it grows with the corpus and is never broadcast or collected. It is stored
as a folder of shards, each small enough for a single task to build and memory-map:

    words-N      a range of word hashes with their counts and ids; frequent words have small ids
    backoffs-N   the backoff weight of each of those words when used as a context
    trie-N       an Elias-Fano trie of the n-grams whose first two words hash to N

Documents are grouped into blocks, and each block sends lookup requests for its distinct words and n-grams
to the shards. Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end
token, which also serves as the context of a document's first word.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.array_files import map_arrays, write_arrays
from clickloom.llm.arrays import (
    count_rows,
    delta_encode,
    is_run_start,
    lengths_to_offsets,
    compress_arrays,
    rank_rows,
    sort_rows,
)
from clickloom.llm.ngram_trie import (
    CERTAIN,
    IMPOSSIBLE,
    NO_WORD,
    CODE_TO_PROBABILITY,
    NgramTrie,
    build_trie,
    quantise,
)
from clickloom.llm.tasks import Columns, compute_task_count
from clickloom.llm.word_blocks import (
    BLOCKS,
    PACKED_ROWS,
    Arrays,
    WordBlock,
    reply_in_batches,
    map_shards,
    split_by_shard,
    gather,
    build_message_rows,
    combine_hashes,
    scatter,
    assign_shards,
    store_word_blocks,
)
from clickloom.sources.filesystem import SharedPath
from clickloom.sources.scratch import ScratchSpace, create_work_folder

ORDER = 3
DISCOUNT = 0.9

# Training tokens per trie shard and per vocabulary shard. These bound the memory used by each task.
TOKENS_PER_TRIE = 1_000_000
TOKENS_PER_WORD_SHARD = 16_000_000

# A shard aggregates its incoming counts whenever more than this many new rows are buffered.
MAX_BUFFERED_COUNTS = 2_000_000
NGRAMS_PER_SEARCH = 300_000

# The end token uses the smallest hash, so it sorts first.
_END_HASH = np.uint64(0)


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a trained model: its location, structure, and total and distinct training token counts."""

    folder: str
    order: int
    word_shards: int
    trie_shards: int
    id_bits: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        folder = str(SharedPath(spark, folder))
        return cls(
            folder,
            **{
                name: int(value[0])
                for name, value in map_arrays(f"{folder}/model").items()
            },
        )

    def save(self) -> None:
        """Write the metadata file, which marks the model folder as complete."""
        metadata = {
            name: np.array([value])
            for name, value in asdict(self).items()
            if name != "folder"
        }
        write_arrays(f"{self.folder}/model", metadata)


class _TokenBlock(NamedTuple):
    """Documents concatenated into one `tokens` array, with an end token before and after each document.

    Each token is an index into `ids`, `counts` and `backoffs`, which are sorted by id. Unknown words map to token 0.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def of(cls, data: Arrays, known: Arrays) -> "_TokenBlock":
        """Join a block's words with `known`, the vocabulary entries for the end token and those words in hash order."""
        (doc_ids, lengths, words), (ids, counts, backoffs) = data, known
        ids = np.append(NO_WORD, ids)
        unique_rows, row_to_token = rank_rows([ids])
        tokens = np.insert(
            row_to_token[2:][words], lengths_to_offsets(lengths), row_to_token[1]
        )
        counts = np.append(0, counts)[unique_rows]
        backoffs = np.append(np.uint8(CERTAIN), backoffs)[unique_rows]
        return cls(doc_ids, lengths + 1, tokens, ids[unique_rows], counts, backoffs)

    def ngrams(self, order: int, num_shards: int) -> tuple[np.ndarray, Arrays]:
        """Return the position, shard and `order` tokens of each n-gram that starts with two known tokens."""
        tokens = np.append(self.tokens, np.zeros(order, np.int32))
        positions = np.flatnonzero((tokens[:-1] != 0) & (tokens[1:] != 0))
        grams = [tokens[positions], tokens[positions + 1]]
        for offset in range(2, order):
            can_extend = (grams[-1] != 0) & (grams[-1] != tokens[0])
            grams.append(tokens[positions + offset] * can_extend)
        return positions, [
            assign_shards(
                combine_hashes(self.ids[grams[0]], self.ids[grams[1]]), num_shards
            ),
            *grams,
        ]


def train(
    documents: DataFrame,
    folder: str | None = None,
    order: int = ORDER,
    discount: float = DISCOUNT,
    tokens_per_trie: int = TOKENS_PER_TRIE,
) -> LanguageModel:
    """Train on all n-grams in `documents` and write the model to `folder`, which must be shared and contain no files.

    If no folder is given, the model lasts until the application ends. Null text is treated as empty, duplicate
    rows are all counted, and rows with a null id are dropped. A model trained on no documents scores every text 0.
    `tokens_per_trie` does not affect scores; for a very large corpus, raise it as far as task memory allows.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            f"the order must be at least 2 and the discount between 0 and 1, not {order} and {discount}"
        )
    spark = documents.sparkSession
    model_path = SharedPath(
        spark, folder or create_work_folder(spark, "language-model")
    )
    if model_path.holds_files():
        raise ValueError(f"{model_path} already holds files")
    model_path.make_folder()
    with ScratchSpace(spark, "training-text", **PACKED_ROWS) as scratch:
        blocks, num_docs, num_words = store_word_blocks(scratch, documents)
        num_tokens = num_docs + num_words
        word_shards, trie_shards = (
            compute_task_count(spark, num_tokens, shard_size)
            for shard_size in (TOKENS_PER_WORD_SHARD, tokens_per_trie)
        )
        vocab_size, max_id = _write_vocabulary(
            scratch, blocks, str(model_path), word_shards
        )
        model = LanguageModel(
            str(model_path),
            order,
            word_shards,
            trie_shards,
            max_id.bit_length(),
            num_tokens,
            vocab_size,
        )
        blocks = _store_token_blocks(scratch, blocks, model, with_backoffs=False)
        _write_backoffs(
            scratch, _write_tries(scratch, blocks, model, discount), model, discount
        )
    model.save()
    return model


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return a materialized table of `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    `score` is the log10 probability of the full text, including its end token. `base_score` is the same under
    the unigram model, (count + 0.5) / (tokens + 0.5 * (distinct tokens + 1)), which treats all unknown words
    as a single word. Null or empty text is scored as just an end token. Duplicate rows are scored
    separately, and rows with a null id are dropped.
    """

    def build_requests(arrays: Arrays) -> Iterator[tuple[int, Arrays]]:
        block = _TokenBlock(*arrays)
        (shard_ids, *grams), _ = count_rows(
            block.ngrams(model.order, model.trie_shards)[1]
        )
        return _encode_trie_messages(shard_ids, [block.ids[column] for column in grams])

    def handle_requests(
        shard_id: int, messages: Iterator[tuple[int, Arrays]]
    ) -> Iterator[Columns]:
        trie = NgramTrie(map_arrays(f"{model.folder}/trie-{shard_id}"))
        requests = (
            (block_id, _decode_trie_message(message, model))
            for block_id, message in messages
        )
        return reply_in_batches(shard_id, requests, trie.look_up, NGRAMS_PER_SEARCH)

    def compute_scores(_: int, arrays: Arrays, codes: Arrays) -> Columns:
        return _score_block(_TokenBlock(*arrays), codes, model)

    with ScratchSpace(documents.sparkSession, "scored-text", **PACKED_ROWS) as scratch:
        word_blocks, _, _ = store_word_blocks(scratch, documents)
        token_blocks = _store_token_blocks(
            scratch, word_blocks, model, with_backoffs=True
        )
        replies = scratch.store(
            map_shards(
                scatter(token_blocks, build_requests),
                model.trie_shards,
                handle_requests,
            )
        )
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        return scratch.keep(
            scratch.store(gather(token_blocks, replies, compute_scores, schema))
        )


def _score_block(block: _TokenBlock, codes: Arrays, model: LanguageModel) -> Columns:
    """Interpolate each token's probability from the lowest order up, then sum the log probabilities per document."""
    positions, columns = block.ngrams(model.order, model.trie_shards)
    reply_indices = rank_rows(columns)[1]
    contexts = block.tokens[:-1]
    counts = block.counts[block.tokens[1:]]
    replies = iter(codes)

    def decode_next_column(level: int, default_code: int) -> np.ndarray:
        """Decode the next reply column, shifting each value from its n-gram's start to the token it predicts."""
        aligned_codes = np.full(len(counts) + level, default_code, np.uint8)
        if len(positions):
            aligned_codes[positions + level - 2] = next(replies)[reply_indices]
        return CODE_TO_PROBABILITY[aligned_codes[: len(counts)]]

    unigram_probs = (counts + 0.5) / (model.tokens + 0.5 * (model.distinct_tokens + 1))
    probs = unigram_probs * CODE_TO_PROBABILITY[block.backoffs][
        contexts
    ] + decode_next_column(2, IMPOSSIBLE)
    for level in range(3, model.order + 1):
        probs = probs * decode_next_column(level, CERTAIN) + decode_next_column(
            level, IMPOSSIBLE
        )
    token_metrics = (
        (counts > 0).astype(np.int64),
        np.log10(unigram_probs),
        np.log10(np.minimum(probs, 1.0)),
    )
    doc_offsets = lengths_to_offsets(block.lengths)[:-1]
    return (
        block.doc_ids,
        block.lengths,
        *(np.add.reduceat(values, doc_offsets) for values in token_metrics),
    )


def _write_vocabulary(
    scratch: ScratchSpace, blocks: DataFrame, folder: str, num_shards: int
) -> tuple[int, int]:
    """Write word counts, with ids derived from shard and frequency rank. Return the vocabulary size and maximum id."""

    def count_words(arrays: Arrays) -> Iterator[tuple[int, Arrays]]:
        block = WordBlock(*arrays)
        hashes = np.append(_END_HASH, block.hashes)
        counts = np.append(len(block.doc_ids), np.bincount(block.words))
        return split_by_shard(assign_shards(hashes, num_shards), hashes, counts)

    def write_shard(
        shard_id: int, messages: Iterator[tuple[int, Arrays]]
    ) -> Iterator[Columns]:
        hashes, counts = _sum_by_key(
            (arrays for _, arrays in messages), [np.uint64, np.int64]
        )
        ids = np.empty(len(hashes), np.int64)
        ids[np.argsort(-counts, kind="stable")] = (
            np.arange(1, len(hashes) + 1) * num_shards + shard_id
        )
        write_arrays(
            f"{folder}/words-{shard_id}",
            {"hashes": hashes, "ids": ids, "counts": counts},
        )
        yield [len(ids)], [ids.max(initial=0)]

    shard_stats = map_shards(
        scatter(blocks, count_words),
        num_shards,
        write_shard,
        "words long, last_id long",
    )
    _, metrics = scratch.store_and_measure(
        shard_stats, words=F.sum("words"), last_id=F.max("last_id")
    )
    return metrics["words"], metrics["last_id"]


def _store_token_blocks(
    scratch: ScratchSpace,
    word_blocks: DataFrame,
    model: LanguageModel,
    with_backoffs: bool,
) -> DataFrame:
    """Convert stored word blocks to a stored table of compressed `_TokenBlock`s, and free the input table."""

    def encode_block(block_id: int, arrays: Arrays, known: Arrays) -> Columns:
        return [block_id], [compress_arrays(*_TokenBlock.of(arrays, known))]

    vocab_entries = scratch.store(_look_up_words(word_blocks, model, with_backoffs))
    token_blocks = scratch.store(
        gather(word_blocks.select("block", "data"), vocab_entries, encode_block, BLOCKS)
    )
    scratch.free(word_blocks, vocab_entries)
    return token_blocks


def _look_up_words(
    blocks: DataFrame, model: LanguageModel, with_backoffs: bool
) -> DataFrame:
    """Return reply messages with the id, count and backoff code of each block's words, in hash order."""

    def build_requests(arrays: Arrays) -> Iterator[tuple[int, Arrays]]:
        hashes = np.append(_END_HASH, np.cumsum(arrays[0]))
        return split_by_shard(assign_shards(hashes, model.word_shards), hashes)

    def handle_requests(
        shard_id: int, messages: Iterator[tuple[int, Arrays]]
    ) -> Iterator[Columns]:
        vocab = map_arrays(f"{model.folder}/words-{shard_id}")
        backoffs = np.full(len(vocab["ids"]), CERTAIN, np.uint8)
        if with_backoffs:
            backoffs = map_arrays(f"{model.folder}/backoffs-{shard_id}")["backoffs"]
        for block_id, (hashes,) in messages:
            rows = np.searchsorted(vocab["hashes"], hashes)
            is_known = rows < len(vocab["hashes"])
            is_known[is_known] = vocab["hashes"][rows[is_known]] == hashes[is_known]
            reply = [
                np.zeros(len(hashes), dtype) for dtype in (np.int64, np.int64, np.uint8)
            ]
            for column, values in zip(reply, (vocab["ids"], vocab["counts"], backoffs)):
                column[is_known] = values[rows[is_known]]
            yield build_message_rows(block_id, [(shard_id, reply)])

    return map_shards(
        scatter(blocks.select("block", "dictionary"), build_requests),
        model.word_shards,
        handle_requests,
    )


def _write_tries(
    scratch: ScratchSpace, blocks: DataFrame, model: LanguageModel, discount: float
) -> DataFrame:
    """Write the tries and return messages for the vocabulary shards with each word's distinct successor count.

    The messages replace the stored token blocks. Materializing them releases the shuffle of all n-grams,
    which is the largest dataset that training writes to disk.
    """

    def count_ngrams(arrays: Arrays) -> Iterator[tuple[int, Arrays]]:
        block = _TokenBlock(*arrays)
        (shard_ids, *grams), counts = count_rows(
            block.ngrams(model.order, model.trie_shards)[1]
        )
        return _encode_trie_messages(
            shard_ids,
            [*(block.ids[column] for column in grams), block.counts[grams[0]], counts],
        )

    def write_shard(
        shard_id: int, messages: Iterator[tuple[int, Arrays]]
    ) -> Iterator[Columns]:
        batches = (_decode_trie_message(message, model) for _, message in messages)
        *grams, first_word_counts, counts = _sum_by_key(
            batches, [np.int64] * (model.order + 2), keys=model.order
        )
        write_arrays(
            f"{model.folder}/trie-{shard_id}",
            build_trie(grams, counts, first_word_counts, discount),
        )
        first_word_ids = grams[0][is_run_start(grams[0]) | is_run_start(grams[1])]
        (word_shard_ids, ranks), successor_counts = count_rows(
            [first_word_ids % model.word_shards, first_word_ids // model.word_shards]
        )
        yield build_message_rows(
            shard_id, split_by_shard(word_shard_ids, ranks, successor_counts)
        )

    return scratch.store(
        map_shards(scatter(blocks, count_ngrams), model.trie_shards, write_shard),
        replacing=blocks,
    )


def _write_backoffs(
    scratch: ScratchSpace,
    successor_counts: DataFrame,
    model: LanguageModel,
    discount: float,
) -> None:
    def write_shard(
        shard_id: int, messages: Iterator[tuple[int, Arrays]]
    ) -> list[Columns]:
        vocab = map_arrays(f"{model.folder}/words-{shard_id}")
        successors_by_rank = np.zeros(len(vocab["ids"]) + 1, np.int64)
        for _, (ranks, counts) in messages:
            successors_by_rank[ranks] += counts
        backoffs = (
            discount
            * successors_by_rank[vocab["ids"] // model.word_shards]
            / vocab["counts"]
        )
        write_arrays(
            f"{model.folder}/backoffs-{shard_id}", {"backoffs": quantise(backoffs)}
        )
        return []

    scratch.store(
        map_shards(successor_counts, model.word_shards, write_shard),
        replacing=successor_counts,
    )


def _encode_trie_messages(
    shard_ids: np.ndarray, columns: Arrays
) -> Iterator[tuple[int, Arrays]]:
    """Split sorted n-grams by shard and delta-encode their first word ids."""
    for shard_id, (first_word_ids, *other_columns) in split_by_shard(
        shard_ids, *columns
    ):
        yield shard_id, [delta_encode(first_word_ids), *other_columns]


def _decode_trie_message(message: Arrays, model: LanguageModel) -> Arrays:
    """Decode a message from `_encode_trie_messages` into columns, mapping word ids to those used in the trie.

    Most words have small ids, which keeps messages compact but would skew a context's children into one
    Elias-Fano bucket. Multiplying by an odd factor spreads them evenly without collisions and preserves `NO_WORD`.
    """
    mask = (1 << model.id_bits) - 1
    factor = round(mask * (math.sqrt(5) - 1) / 2) | 1
    return [
        np.cumsum(message[0]),
        *(ids * factor & mask for ids in message[1 : model.order]),
        *message[model.order :],
    ]


def _sum_by_key(batches: Iterable[Arrays], dtypes: list[type], keys: int = 1) -> Arrays:
    """Group `batches` by their first `keys` columns and sum the last, aggregating incrementally to limit memory use."""
    buffer = [[np.empty(0, dtype) for dtype in dtypes]]
    pending_rows = 0

    def flush_buffer() -> Arrays:
        *columns, counts = map(np.concatenate, zip(*buffer))
        buffer.clear()
        order, is_new_key = sort_rows(columns[:keys])
        return [
            *(column[order[is_new_key]] for column in columns),
            np.add.reduceat(counts[order], np.flatnonzero(is_new_key)),
        ]

    for batch in batches:
        buffer.append(batch)
        pending_rows += len(batch[0])
        if pending_rows > MAX_BUFFERED_COUNTS:
            buffer.append(flush_buffer())
            pending_rows = 0
    return flush_buffer()
