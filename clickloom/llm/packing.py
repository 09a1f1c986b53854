"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence capacity.

Spark aggregates the pieces into a histogram with at most one row per length. A linear program over that
histogram plans the sequence layouts, and each piece is assigned a slot by its rank among pieces of the
same length. Pieces stay evenly distributed across tasks, however skewed the lengths are.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.arrays import binary_column, segment_ids, ragged_range
from clickloom.llm.columns import select_id_and_text, with_shuffled_running_total
from clickloom.llm.configuration_lp import SequenceLayout, plan_layouts
from clickloom.llm.tasks import Columns, map_texts
from clickloom.llm.tokenizing import encoder_for, broadcast_tokenizer
from clickloom.sources.scratch import ScratchSpace, create_small_dataframe


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian uint32 values).
    Null or empty text produces one piece containing only `end_id`. Duplicate rows each produce their
    own pieces, and rows with a null id are dropped.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        token_ids, token_counts = encoder_for(tokenizer_broadcast.value).encode(
            batch["text"]
        )
        piece_counts = token_counts // capacity + 1
        doc_indices = segment_ids(piece_counts)
        piece_indices = ragged_range(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] + 1 - piece_indices * capacity, capacity
        )
        packed_ids = binary_column(
            np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
                "<u4", copy=False
            ),
            lengths,
        )
        return (
            batch["doc_id"].take(doc_indices),
            piece_indices.astype(np.int32),
            piece_indices * capacity,
            lengths,
            packed_ids,
        )

    return map_texts(
        select_id_and_text(documents),
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` within that sequence. Sequences have no gaps and are numbered from 0.

    `pieces` must have a `doc_id`, a `piece` number and a `length` from 1 to `capacity`; other columns pass through.
    """
    spark = pieces.sparkSession
    with ScratchSpace(spark, "pieces") as scratch:
        pieces = scratch.keep(scratch.store(pieces.drop("sequence_id", "offset")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have a length that is not from 1 to {capacity}"
        )
    slots_df = F.broadcast(_build_slots(spark, plan_layouts(histogram, capacity)))

    keyed_df = pieces.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    ranked_df = with_shuffled_running_total(
        keyed_df, "rank", F.lit(1), "length", ["doc_id", "piece"]
    )
    slot_index = F.col("rank") - F.col("first_rank")
    return (
        ranked_df.join(slots_df, "length")
        .filter((slot_index >= 0) & (slot_index < F.col("pieces")))
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", slot_index, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + slot_index % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `ids` and an array of `pieces` (`offset`, `length`, `doc_id`)."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    ).alias("pieces")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
            ).alias("ids"),
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def _build_slots(spark: SparkSession, layouts: list[SequenceLayout]) -> DataFrame:
    """Build a lookup table from piece rank ranges to sequences and offsets, with one row per layout and length.

    Each layout exhausts a length or a configuration, or halves the remaining pieces of a length, and contains
    fewer than sqrt(2 * capacity) distinct lengths. The table size is therefore bounded in terms of the capacity.
    """
    rows, next_rank, next_sequence_id = [], {}, 0
    for layout, num_sequences in layouts:
        offset = 0
        for length, count in layout.items():
            rows.append(
                (
                    length,
                    next_rank.get(length, 0),
                    count * num_sequences,
                    count,
                    next_sequence_id,
                    offset,
                )
            )
            next_rank[length] = next_rank.get(length, 0) + count * num_sequences
            offset += length * count
        next_sequence_id += num_sequences
    schema = "length long, first_rank long, pieces long, per_sequence long, first_sequence long, first_offset long"
    return create_small_dataframe(spark, rows, schema)
