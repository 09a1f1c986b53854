import math
import zlib
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm import queries
from clickloom.llm.configuration_lp import (
    find_best_configuration,
    plan_layouts,
    sequence_count,
    solve_relaxation,
)
from clickloom.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
)
from clickloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, table, drop_null_ids
from tests.rows import values


def reference_chunks(rows, capacity):
    """Yield (doc_id, piece index, token IDs as bytes) for each expected piece."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    for doc_id, text in drop_null_ids(rows):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        yield from (
            (doc_id, start // capacity, ids[start : start + capacity].tobytes())
            for start in range(0, len(ids), capacity)
        )


def sequence_lengths(assignments_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = []
    for _, pieces in groupby(
        values(assignments_df, "sequence_id", "offset", "length"),
        lambda piece: piece[0],
    ):
        lengths.append(0)
        for _, offset, length in pieces:
            assert offset == lengths[-1]
            lengths[-1] += length
    return lengths


@settings(deadline=None, max_examples=50)
@given(st.dictionaries(st.integers(3, 20), st.integers(0, 50), min_size=1, max_size=4))
def test_knapsack_finds_optimal_configuration(price_by_size):
    sizes, prices = np.array(sorted(price_by_size.items())).T
    best_value = max(
        prices @ counts
        for counts in product(range(7), repeat=len(sizes))
        if sizes @ counts <= 20
    )
    configuration = find_best_configuration(sizes, prices.astype(float), 20)
    assert sizes @ configuration <= 20 and prices @ configuration == best_value


@settings(deadline=None, max_examples=40)
@given(
    st.dictionaries(
        st.integers(1, 64),
        st.one_of(st.integers(1, 9), st.integers(1, 10**11)),
        max_size=12,
    )
)
def test_plan_assigns_each_piece_once_with_bounded_layout_count(histogram):
    assigned_counts = Counter()
    layouts = plan_layouts(histogram, 64)
    for layout, repeats in layouts:
        assert sum(length * count for length, count in layout.items()) <= 64
        assigned_counts.update(
            {length: count * repeats for length, count in layout.items()}
        )
    assert assigned_counts == histogram and len(layouts) < 400


def test_lp_finds_optimum_on_best_fit_decreasing_worst_case():
    histogram = {942: 1200, 1065: 600, 1106: 600, 2089: 600}
    solution = solve_relaxation(
        np.array(list(histogram)), np.array(list(histogram.values()), float), 4096
    )
    assert sum(solution.values()) == pytest.approx(900, rel=0.02)
    assert sequence_count(plan_layouts(histogram, 4096)) == 900


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (20, "a " * 63), (21, "a " * 64), *[(22, "a b c")] * 99], []],
)
def test_documents_round_trip_through_packed_sequences(spark, rows):
    pieces_df = tokenize_into_pieces(
        table(spark, rows),
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        capacity=64,
        end_id=1,
    )
    assignments_df = assign_pieces_to_sequences(pieces_df, 64)
    sequences = dict(values(assemble_sequences(assignments_df), "sequence_id", "ids"))

    unpacked_pieces = [
        (
            row.doc_id,
            row.piece,
            bytes(
                sequences[row.sequence_id][
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            ),
        )
        for row in assignments_df.collect()
    ]
    assert sorted(unpacked_pieces) == sorted(reference_chunks(rows, 64))
    assert all(length <= 64 for length in sequence_lengths(assignments_df)) and list(
        sequences
    ) == list(range(len(sequences)))


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces have a length"):
        assign_pieces_to_sequences(
            table(
                spark,
                [(1, 0, 0), (2, 0, 65), (3, 0, None)],
                "doc_id long, piece int, length long",
            ),
            64,
        )


def test_query_matches_checksums_and_minimizes_sequence_count(spark, small_data):
    assignments_df = queries.packed_sequences(spark, small_data)
    pieces = reference_chunks(
        values(queries.read_corpus(spark, small_data), "doc_id", "text"), 4096
    )
    expected = [
        (doc_id, piece, 4096 * piece, len(ids) // 4, zlib.crc32(ids))
        for doc_id, piece, ids in pieces
    ]
    assert (
        values(assignments_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    lengths = sequence_lengths(assignments_df)
    assert max(lengths) <= 4096 and len(lengths) == math.ceil(sum(lengths) / 4096)
