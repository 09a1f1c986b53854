import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import elias_fano
from clickloom.llm.array_files import map_arrays, write_arrays
from clickloom.llm.arrays import (
    count_rows,
    compress_arrays,
    rank_rows,
    decompress_arrays,
)

NUMBERS = st.one_of(st.integers(0, 3), st.integers(0, 2**64 - 1))


@settings(deadline=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.lists(st.integers(0, 255)),
    st.lists(st.floats()),
)
def test_array_compression_round_trip_is_lossless(longs, small_ints, doubles):
    arrays = [
        np.array(longs, np.int64),
        np.array(small_ints, np.int32),
        np.array(doubles, np.float64),
    ]
    assert [
        (a.dtype, a.tobytes()) for a in decompress_arrays(compress_arrays(*arrays))
    ] == [(a.dtype, a.tobytes()) for a in arrays]


@settings(deadline=None)
@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS)))
def test_row_ranks_and_counts_match_python_tuples_for_any_bit_width(rows):
    columns = list(np.array(rows, np.uint64).reshape(-1, 3).T)
    distinct_rows = sorted(set(rows))
    (first_indices, ranks), (key_columns, counts) = rank_rows(columns), count_rows(
        columns
    )
    assert list(zip(*key_columns, counts)) == [
        (*row, rows.count(row)) for row in distinct_rows
    ]
    assert [rows[index] for index in first_indices] == distinct_rows
    assert [distinct_rows[rank] for rank in ranks] == rows


@settings(deadline=None)
@given(
    st.lists(st.one_of(st.integers(0, 70), st.integers(0, 2**50)), max_size=300),
    st.integers(0, 2**51),
)
def test_elias_fano_supports_sparse_and_bulk_indexing_and_search(numbers, extra_target):
    values = np.array(sorted(numbers), np.int64)
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    targets = np.concatenate([values, values + 1, [0, extra_target]])
    for step in (1, 41):
        assert (
            sequence[np.arange(len(values))[::-step]].tolist()
            == values[::-step].tolist()
        )
        indices, is_equal = sequence.successor(targets[::-step])
        assert indices.tolist() == np.searchsorted(values, targets[::-step]).tolist()
        assert is_equal.tolist() == np.isin(targets[::-step], values).tolist()


def test_elias_fano_is_compact_and_searchable_when_memory_mapped(tmp_path):
    values = np.cumsum(np.random.default_rng(0).integers(1, 1024, 100_000))
    write_arrays(f"file:{tmp_path}/level", {"values": elias_fano.encode(values)})
    mapped = map_arrays(f"file:{tmp_path}/level")["values"]

    assert mapped.nbytes * 8 < 11.1 * len(values) and not mapped.flags.owndata
    assert elias_fano.EliasFano(mapped).successor(values[::97])[0].tolist() == list(
        range(0, len(values), 97)
    )
