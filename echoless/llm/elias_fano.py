"""Elias-Fano encoding: stores n sorted integers below u in about 2 + log2(u / n) bits each, with random access.

The low bits of the values are bit-packed. The high bits are unary-coded: value ``i`` sets bit ``high + i + 1``.
The ``i``-th set bit therefore locates value ``i``, and the ``h``-th zero locates the first value with high bits ``h``.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from echoless.llm.arrays import changes, lengths_to_offsets, run_offsets

# The select directory stores one cumulative 32-bit popcount per block of this many high-bit words.
WORDS_PER_BLOCK = 4

_HEADER_WORDS = 3
_SELECT_IN_BYTE = (
    np.argsort(1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable")
    .astype(np.uint8)
    .ravel()
)


class EliasFano:
    """View over an encoded sequence of fewer than 2**32 values, backed by ``words``, which may be memory-mapped."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words.view("<u8")
        self._count, self._low_bits, self._top = self.words[:_HEADER_WORDS].tolist()
        section_offsets = _HEADER_WORDS + lengths_to_offsets(
            _section_word_counts(self._count, self._low_bits, self._top)
        )
        _, self._lows, self._highs, directory = np.split(self.words, section_offsets)
        self._ones_before = directory.view("<u4")
        self._low_mask = np.uint64((1 << self._low_bits) - 1)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode non-negative integers that never decrease."""
        values = np.asarray(values).astype(np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must never decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max(0, (max_value // max(1, count)).bit_length() - 1)
        header = (count, low_bits, max_value >> low_bits)
        low_words, high_words = _section_word_counts(*header)

        bits = np.zeros(64 * high_words, bool)
        bits[(values >> low_bits).view(np.int64) + np.arange(1, count + 1)] = True
        highs = np.packbits(bits, bitorder="little").view("<u8")
        directory = (
            lengths_to_offsets(np.bitwise_count(highs))[:-1:WORDS_PER_BLOCK]
            .astype("<u4")
            .view("<u8")
        )
        lows = _pack_bits(values & np.uint64((1 << low_bits) - 1), low_bits, low_words)
        return cls(np.concatenate([np.array(header, "<u8"), lows, highs, directory]))

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices as signed integers."""
        highs = (self._select(indices, of_zeros=False) - indices - 1).view(np.uint64)
        return (highs << self._low_bits | self._low(indices)).view(np.int64)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match."""
        targets = targets.astype(np.uint64)
        high = np.minimum(targets >> self._low_bits, self._top + 1).view(np.int64)
        low = targets & self._low_mask
        # Sorted queries often share a bucket, so look it up once for each consecutive run.
        is_bucket_start = changes(high)
        buckets = high[is_bucket_start]
        bucket_indices = np.cumsum(is_bucket_start) - 1
        indices, end = (
            (self._select(rank, of_zeros=True) - rank)[bucket_indices]
            for rank in (buckets, buckets + 1)
        )
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(indices < end)
        start = indices[active]
        end = end[active]
        low = low[active]
        while len(active):
            mid = (start + end) >> 1
            mid_low = self._low(mid)
            is_match[active[mid_low == low]] = True
            is_less = mid_low < low
            start = start + is_less * (mid + 1 - start)
            end = mid + is_less * (end - mid)
            indices[active] = start
            pending = np.flatnonzero(start < end)
            active = active[pending]
            start = start[pending]
            end = end[pending]
            low = low[pending]
        return indices, is_match

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return (
            64 * WORDS_PER_BLOCK * np.arange(len(self._ones_before)) - self._ones_before
        )

    def _low(self, indices: np.ndarray) -> np.ndarray:
        positions = indices * self._low_bits
        word_index = positions >> 6
        shift = (positions & 63).view(np.uint64)
        return (
            self._lows[word_index] >> shift
            | self._lows[word_index + 1] << 1 << 63 - shift
        ) & self._low_mask

    def _select(self, ranks: np.ndarray, of_zeros: bool) -> np.ndarray:
        """Return the positions of the set bits (or zeros, if ``of_zeros``) with the given zero-based ranks."""
        block_ranks = self._zeros_before if of_zeros else self._ones_before
        flip_mask = np.uint64((1 << 64) - 1 if of_zeros else 0)
        block = (
            np.searchsorted(block_ranks, ranks.astype(block_ranks.dtype), "right") - 1
        )
        word_index = block * WORDS_PER_BLOCK
        remaining = (ranks - block_ranks[block]).astype(np.uint8)
        for _ in range(WORDS_PER_BLOCK - 1):
            popcount = np.bitwise_count(self._highs[word_index] ^ flip_mask)
            should_skip = remaining >= popcount
            remaining -= popcount * should_skip
            word_index += should_skip
        bits = self._highs[word_index] ^ flip_mask
        shift = np.zeros(len(word_index), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            popcount = np.bitwise_count(bits.astype(half_dtype))
            should_skip = remaining >= popcount
            remaining -= popcount * should_skip
            skipped_bits = should_skip * np.uint8(np.iinfo(half_dtype).bits)
            bits = (bits >> skipped_bits).astype(half_dtype)
            shift = shift + skipped_bits
        return 64 * word_index + (
            shift + _SELECT_IN_BYTE[bits.astype(np.intp) * 8 + remaining]
        )


def _section_word_counts(count: int, low_bits: int, max_high: int) -> tuple[int, int]:
    """Return the low and high section sizes in words. An even block count keeps the directory word-aligned."""
    alignment = 2 * WORDS_PER_BLOCK
    return (
        count * low_bits // 64 + 2,
        ((count + max_high + 2) // (64 * alignment) + 1) * alignment,
    )


def _pack_bits(values: np.ndarray, bit_width: int, n_words: int) -> np.ndarray:
    positions = np.arange(len(values)) * bit_width
    word_index = positions >> 6
    shift = (positions & 63).view(np.uint64)
    offsets = run_offsets(changes(word_index))
    first, last = offsets[:-1], offsets[1:] - 1
    packed = np.zeros(n_words, "<u8")
    packed[word_index[first]] = np.bitwise_or.reduceat(values << shift, first)
    packed[word_index[last] + 1] |= values[last] >> 1 >> 63 - shift[last]
    return packed
