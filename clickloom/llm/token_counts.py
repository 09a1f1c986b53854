"""Exact token counting that distributes large documents across tasks using overlap resynchronisation.

A large text is split into overlapping chunks, each encoded independently with offsets. Tokens near
a chunk's edges may be wrong because it can start or end mid-word. Adjacent chunks are therefore
spliced at a *stable common boundary*: a position in their overlap where both start a pre-token,
at least a safety margin away from the chunk edges.

This is exact because the tokenizer splits text into pre-tokens from left to right, looks ahead no
further than the margin, and never merges across pre-tokens. The left chunk matches the full text
from its own splice point onward, so any of its boundaries at least a margin before its end is also
a boundary in the full text. The right chunk starts a pre-token there too, and reads the same
characters from that point on.

If any seam (the junction of two adjacent chunks) has no such boundary, the document is re-chunked
with a larger overlap, if necessary until it fits in a single chunk.
"""

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from clickloom.llm.columns import select_id_and_text
from clickloom.llm.tasks import BATCH_BYTES, Columns, map_texts, compute_task_count
from clickloom.llm.tokenizing import encoder_for, broadcast_tokenizer
from clickloom.sources.scratch import ScratchSpace

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
OVERLAP_GROWTH_FACTOR = 8

# How far a split pattern looks past the end of a pre-token. The margin is this plus the longest added token's length.
LOOKAHEAD_CHARS = 4

_BOUNDARIES_TYPE = "array<struct<at:long,tokens:long>>"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row's full text, using the tokenizer JSON at `tokenizer_path`.

    No special tokens are added; any that appear in the text get the tokenizer's default handling.
    Null and empty texts have 0 tokens. Duplicate rows are preserved, and rows with a null id are dropped.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError(
            f"the overlap must be from 1 to the chunk's {chunk_chars} characters, not {overlap_chars}"
        )
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    texts = select_id_and_text(documents).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    needs_chunking = F.col("n_bytes") > chunk_chars + overlap_chars

    def count_unchunked(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["n_bytes"],
            encoder_for(tokenizer_broadcast.value).count(batch["text"]),
        )

    counts = map_texts(
        texts.filter(~needs_chunking),
        count_unchunked,
        "doc_id long, n_bytes long, n_tokens long",
    )
    for chunked_counts in _count_in_chunks(
        texts.filter(needs_chunking), tokenizer_broadcast, chunk_chars, overlap_chars
    ):
        counts = counts.unionByName(chunked_counts)
    return counts


def _count_in_chunks(
    texts: DataFrame, tokenizer_broadcast: Broadcast, stride: int, overlap: int
) -> Iterator[DataFrame]:
    """Yield token counts for the texts whose chunks align, retrying the rest with increasing overlap."""
    spark = texts.sparkSession
    total_bytes = F.sum("n_bytes")
    with ScratchSpace(spark, "token-counts") as scratch:
        pending, metrics = scratch.store_and_measure(
            texts.withColumn("row", F.monotonically_increasing_id()), size=total_bytes
        )
        while metrics["size"]:
            num_partitions = compute_task_count(spark, metrics["size"], BATCH_BYTES)
            chunks = _split_into_chunks(
                pending, max(stride, overlap), overlap
            ).repartition(num_partitions, "row", "chunk")
            totals = _merge_chunk_counts(
                _tokenize_chunks(chunks, tokenizer_broadcast, overlap)
            ).join(pending.drop("text"), "row")
            totals, metrics = scratch.store_and_measure(
                totals, size=F.sum(F.when(F.isnull("n_tokens"), F.col("n_bytes")))
            )
            yield scratch.keep(totals).filter(F.isnotnull("n_tokens")).select(
                "doc_id", "n_bytes", "n_tokens"
            )
            pending, overlap = (
                pending.join(totals.filter(F.isnull("n_tokens")), "row", "semi"),
                overlap * OVERLAP_GROWTH_FACTOR,
            )


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    def split_texts(batch: pa.RecordBatch) -> Columns:
        chunks = [
            (
                row_id,
                chunk_index,
                start + stride + overlap >= len(text),
                text[start : start + stride + overlap],
            )
            for row_id, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist())
            for chunk_index, start in enumerate(
                range(0, max(len(text) - overlap, 1), stride)
            )
        ]
        return [list(column) for column in zip(*chunks)]

    return map_texts(
        texts.select("row", "text"),
        split_texts,
        "row long, chunk long, is_last boolean, text string",
    )


def _tokenize_chunks(
    chunks: DataFrame, tokenizer_broadcast: Broadcast, overlap: int
) -> DataFrame:
    """Return each chunk's token count (`tokens`) and the stable boundaries in its `head` and `tail` overlaps."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        tokenizer = encoder_for(tokenizer_broadcast.value).tokenizer
        margin = _boundary_margin(tokenizer)
        counts = []
        heads = []
        tails = []
        for text in batch["text"].to_pylist():
            encoding = tokenizer.encode(text, add_special_tokens=False)
            counts.append(len(encoding))
            heads.append(_find_stable_boundaries(encoding, 0, overlap, margin))
            tails.append(
                _find_stable_boundaries(encoding, len(text) - overlap, overlap, margin)
            )
        return batch["row"], batch["chunk"], batch["is_last"], counts, heads, tails

    schema = f"row long, chunk long, is_last boolean, tokens long, head {_BOUNDARIES_TYPE}, tail {_BOUNDARIES_TYPE}"
    return map_texts(chunks, encode_batch, schema)


def _boundary_margin(tokenizer: Tokenizer) -> int:
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return LOOKAHEAD_CHARS + max(
        (len(token.content) for token in added_tokens), default=0
    )


def _find_stable_boundaries(
    encoding: Encoding, start: int, overlap: int, margin: int
) -> list[tuple[int, int]]:
    """Return (relative offset, preceding token count) for each stable boundary in the overlap beginning at `start`.

    Boundaries that a normalizer introduces within a single source character are excluded.
    """
    char_span = encoding.token_to_chars
    pre_token_index = encoding.token_to_word
    start_token, end_token = (
        bisect_left(range(len(encoding)), offset, key=lambda token: char_span(token)[0])
        for offset in (start + margin, start + overlap - margin)
    )
    return [
        (char_span(token)[0] - start, token)
        for token in range(max(start_token, 1), end_token)
        if pre_token_index(token) != pre_token_index(token - 1)
        and char_span(token)[0] >= char_span(token - 1)[1]
    ]


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate chunk counts into `n_tokens` per `row`, or null if any of its seams has no common boundary.

    Each seam contributes the left chunk's token count before the splice point minus the right chunk's.
    A final seam after the last chunk contributes that chunk's full token count.
    """
    chunk, null = F.col("chunk"), F.lit(None)
    head_seam = F.struct(
        chunk.alias("seam"),
        null.alias("left"),
        F.col("head").alias("right"),
        null.alias("rest"),
    )
    last_chunk_tokens = F.when(F.col("is_last"), F.col("tokens"))
    tail_seam = F.struct(
        (chunk + 1).alias("seam"),
        F.col("tail").alias("left"),
        null.alias("right"),
        last_chunk_tokens.alias("rest"),
    )
    seams = (
        chunks.select("row", F.inline(F.array(head_seam, tail_seam)))
        .filter(F.col("seam") > 0)
        .groupBy("row", "seam")
        .agg(
            *(
                F.first(column, ignorenulls=True).alias(column)
                for column in ("left", "right", "rest")
            )
        )
        .withColumn("splice", F.array_min(F.array_intersect("left.at", "right.at")))
    )
    left, right = (
        F.get(F.filter(side, lambda boundary: boundary.at == F.col("splice")), 0)
        for side in ("left", "right")
    )
    token_delta = F.coalesce("rest", left.tokens - right.tokens)
    return seams.groupBy("row").agg(
        F.when(F.count(token_delta) == F.count("*"), F.sum(token_delta)).alias(
            "n_tokens"
        )
    )
