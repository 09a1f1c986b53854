"""Elias-Fano encoding of a non-decreasing sequence, searchable without decoding.

For n values below u, the low log2(u / n) bits of each value are stored verbatim. The high bits are
unary-coded in one bit vector: a zero starts each bucket, followed by a one for every value in that bucket.
This takes about 2 + log2(u / n) bits per value. All operations are vectorized over arrays of arguments.
"""

from functools import cached_property

import numpy as np

from clickloom.llm.arrays import lengths_to_offsets

_HEADER_BYTES = 32

# Lookup table of the set-bit positions in each byte value, least significant first.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-decreasing values from 0 to 2**56 into the byte format read by `EliasFano`."""
    count = len(values)
    max_value = int(values[-1]) if len(values) else 0
    low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)
    high = np.zeros((count + (max_value >> low_width) + 3 + 63) // 64 * 64, bool)
    high[(values >> low_width) + np.arange(1, count + 1)] = True
    low = np.unpackbits(
        values.astype("<i8").view(np.uint8).reshape(count, 8),
        axis=1,
        count=low_width,
        bitorder="little",
    )
    header = np.array([count, max_value, low_width, len(high) // 8], np.int64).view(
        np.uint8
    )
    packed = [np.packbits(bits, bitorder="little") for bits in (high, low.ravel())]
    return np.concatenate([header, *packed, np.zeros(8, np.uint8)])


class EliasFano:
    """A zero-copy view of an encoded sequence, so the underlying bytes may be memory-mapped."""

    def __init__(self, data: np.ndarray):
        self._count, self._last, self._width, high_bytes = (
            data[:_HEADER_BYTES].view(np.int64).tolist()
        )
        self._high = data[_HEADER_BYTES : _HEADER_BYTES + high_bytes].view(np.uint64)
        low = data[_HEADER_BYTES + high_bytes :]
        self._low_from_byte = np.ndarray(len(low) - 7, np.int64, low, strides=(1,))

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (
            self._select(indexes, ones=True) - indexes - 1
        ) << self._width | self._low(indexes)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match."""
        targets = np.minimum(targets, self._last + 1)
        high = targets >> self._width
        low = targets & ((1 << self._width) - 1)
        lower_bounds, end = self._select(np.append(high, high + 1), ones=False).reshape(
            2, -1
        ) - (high, high + 1)
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(lower_bounds < end)
        begin = lower_bounds[active]
        end = end[active]
        low = low[active]
        while len(active):
            middle = (begin + end) >> 1
            diff = self._low(middle) - low
            begin = np.where(diff < 0, middle + 1, begin)
            end = np.where(diff < 0, end, middle)
            lower_bounds[active], is_equal[active[diff == 0]] = begin, True
            unresolved = np.flatnonzero(begin < end)
            active = active[unresolved]
            begin = begin[unresolved]
            end = end[unresolved]
            low = low[unresolved]
        return lower_bounds, is_equal

    def _low(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self._width
        return self._low_from_byte[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._high))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self._ones_before)) - self._ones_before

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions in the high bit vector of the ones (or zeros) with the given ranks."""
        if len(ranks) > 4 * len(self._high):
            # With several queries per 64-bit word, one full scan is cheaper than a search per rank.
            bits = np.unpackbits(
                (self._high if ones else ~self._high).view(np.uint8), bitorder="little"
            )
            return np.flatnonzero(bits.view(bool))[ranks]
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_indexes = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = self._high[word_indexes] if ones else ~self._high[word_indexes]
        local_ranks = (ranks - prefix_counts[word_indexes]).astype(np.uint8)
        offsets = np.zeros(len(ranks), np.uint8)
        for dtype in (np.uint32, np.uint16, np.uint8):
            lower_count = np.bitwise_count(bits.astype(dtype))
            in_upper_half = local_ranks >= lower_count
            shift = in_upper_half * np.uint8(8 * dtype().itemsize)
            bits = (bits >> shift).astype(dtype)
            local_ranks = local_ranks - in_upper_half * lower_count
            offsets = offsets + shift
        return (
            word_indexes * 64
            + offsets
            + _SET_BITS[bits.astype(np.intp) * 8 + local_ranks]
        )
