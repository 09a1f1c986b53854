"""NumPy helpers for work inside tasks: runs in sorted arrays, ragged ranges, and a compact form for shuffles."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches begins, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start and of each length, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def sort_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the rows of some non-negative columns, and in that order, whether each row is a new one.

    NumPy sorts plain numbers many times faster than it finds an order. So each row's place rides in the
    low bits of its key, and keys that are too wide for that are sorted in passes, lowest digits first.
    """
    count = len(columns[0])
    places = np.arange(count, dtype=np.uint64)
    place_bits = count.bit_length()
    digits = _radix_digits(columns, 64 - place_bits)
    order = slice(None)
    for number, digit in enumerate(digits):
        keys = digit[order] << place_bits | places
        keys.sort()
        moves = (keys & ((1 << place_bits) - 1)).view(np.int64)
        order = order[moves] if number else moves
    is_new = is_run_start(keys >> place_bits)
    for digit in digits[:-1]:
        is_new |= is_run_start(digit[order])
    return order, is_new


def _radix_digits(columns: Sequence[np.ndarray], digit_bits: int) -> list[np.ndarray]:
    """Each row as one long number, cut into digits, lowest first."""
    digits = [np.zeros(len(columns[0]), np.uint64)]
    used = 0
    for column in reversed(columns):
        values = column.astype(np.uint64, copy=False)
        bits = int(column.max(initial=0)).bit_length()
        while used + bits > digit_bits:
            room = digit_bits - used
            digits[-1] |= (values & ((1 << room) - 1)) << used
            digits.append(np.zeros(len(values), np.uint64))
            values = values >> room
            bits = bits - room
            used = 0
        digits[-1] |= values << used
        used += bits
    return digits


def rank_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The index of one of each distinct row, in sorted order, and every row's rank among those."""
    order, is_new = sort_rows(columns)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return order[is_new], ranks


def count_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of some non-negative columns, sorted, and how often each occurs."""
    widths = [int(column.max(initial=0)).bit_length() for column in columns]
    if sum(widths) > 63:
        firsts, ranks = rank_rows(columns)
        return [column[firsts] for column in columns], np.bincount(ranks)
    keys, counts = np.unique(
        _radix_digits(columns, 63)[0].view(np.int64), return_counts=True
    )
    return [
        keys >> sum(widths[at + 1 :]) & ((1 << width) - 1)
        for at, width in enumerate(widths)
    ], counts


def binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One Arrow binary value for each stretch of `values`, holding its raw bytes."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """One Arrow list for each stretch of `values`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths)).cast(pa.int32()), values
    )


def texts_to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some texts that are not null, and the offsets of the texts in them."""
    _, offsets, data = (wide := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, wide.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf8_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `utf8_of`."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress flat arrays of numbers.

    The first bytes of all numbers are coded together, then the second, and so on as far as any is not
    zero. Small or skewed numbers thus take little more than their entropy.
    """
    header, planes = [len(arrays)], []
    for array in map(np.ascontiguousarray, arrays):
        width = (
            int(array.view(f"u{array.itemsize}").max(initial=0)).bit_length() + 7
        ) // 8
        header += [ord(array.dtype.char), width, len(array)]
        planes += [
            array.view(np.uint8)[place :: array.itemsize].tobytes()
            for place in range(width)
        ]
    parts = [np.array(header, np.int64).tobytes(), *planes]
    coder = zstandard.ZstdCompressor(level=1).compressobj(size=sum(map(len, parts)))
    coded = [
        coder.compress(part) + coder.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join(coded) + coder.flush()


def decompress_arrays(packed: bytes) -> list[np.ndarray]:
    """The arrays that `pack` was given."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    at = 8 + 24 * int(data[:8].view(np.int64)[0])
    arrays = []
    for kind, width, length in data[8:at].view(np.int64).reshape(-1, 3).tolist():
        array = np.zeros(length, chr(kind))
        for place in range(width):
            array.view(np.uint8)[place :: array.itemsize] = data[at : at + length]
            at += length
        arrays.append(array)
    return arrays


def delta_encode(ascending: np.ndarray) -> np.ndarray:
    """The first value and then the steps between values, which pack well. `cumsum` undoes it."""
    return np.diff(ascending, prepend=np.zeros(1, ascending.dtype))
