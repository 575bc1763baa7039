"""Compute Burrows-Wheeler transforms (BWTs) of string shards and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications", 2014, and reads only the
BWTs. Each shard's rows are already sorted and keep their relative order, so only the interleave (the source shard
of each merged row) has to be computed. The paper extends the sorted prefix by one symbol per pass; this
implementation uses prefix doubling, so 200 symbols take 8 passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from echoless.llm.arrays import changes, lengths_to_offsets, run_offsets

# End-of-string sentinel. Bytes are stored as their value plus one, and terminators never compare equal.
TERMINATOR = 0
# A shard of this size can be sorted within the CPU cache, with three ranks packed into each sort key.
SHARD_SYMBOLS = 32_000


def compute_bwt(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of a shard of terminated strings."""
    size = len(symbols)
    ends = np.flatnonzero(symbols == TERMINATOR)
    rank = symbols.astype(np.int64) + (len(ends) - 1)
    rank[ends] = np.arange(len(ends))
    positions = np.arange(size)
    position_bits = size.bit_length()
    depth = 1
    while True:
        rank_bits = max(1, int(rank.max()).bit_length())
        ranks_per_key = (63 - position_bits) // rank_bits
        if ranks_per_key < 2:
            raise ValueError(f"a shard of {size} symbols is too large")
        keys = rank.copy()
        for offset in range(depth, depth * ranks_per_key, depth):
            keys <<= rank_bits
            keys[: max(0, size - offset)] |= rank[offset:]
        keys = np.sort(keys << position_bits | positions)
        suffix_array = keys & (1 << position_bits) - 1
        is_bucket_start = changes(keys >> position_bits)
        if is_bucket_start.all():
            return symbols[suffix_array - 1], suffix_array
        rank[suffix_array] = np.cumsum(is_bucket_start) - 1
        depth *= ranks_per_key


@dataclass(frozen=True)
class ShardMerge:
    """Merged BWT rows, numbered consecutively across shards and sorted by their first ``depth`` symbols.

    ``common[i]`` is the longest common prefix (LCP) length of ``rows[i]`` and ``rows[i + 1]``, capped at ``depth``.
    """

    rows: np.ndarray
    common: np.ndarray
    depth: int

    @classmethod
    def of(cls, bwts: Sequence[np.ndarray], depth: int) -> ShardMerge:
        """Merge the BWTs, refining the interleave until rows are sorted by their first ``depth`` symbols."""
        # A stable sort of a BWT gives each row's first symbol and the row of its next suffix.
        starts = lengths_to_offsets([len(bwt) for bwt in bwts])
        successors = np.concatenate(
            [start + np.argsort(bwt, kind="stable") for start, bwt in zip(starts, bwts)]
        )
        first_symbols = np.concatenate(bwts)[successors]
        rows = np.argsort(first_symbols, kind="stable")
        is_bucket_start = changes(first_symbols[rows]) | (
            first_symbols[rows] == TERMINATOR
        )

        passes, prefix_length = [], 1
        while True:
            # A bucket is a run of merged rows that share their first prefix_length symbols.
            bucket_ids = np.empty(len(rows), np.int64)
            bucket_ids[rows] = np.cumsum(is_bucket_start)
            if prefix_length >= depth or is_bucket_start.all():
                break
            passes.append((prefix_length, bucket_ids, successors))
            # Keys are already sorted within each shard, so the stable sort only merges one run per shard.
            keys = bucket_ids << 32 | bucket_ids[successors]
            rows = np.argsort(keys, kind="stable")
            is_bucket_start = changes(keys[rows])
            successors = successors[successors]
            prefix_length = 2 * prefix_length

        lcp = np.full(len(rows) - 1, depth)
        boundaries = np.flatnonzero(is_bucket_start[1:])
        lcp[boundaries] = np.minimum(
            _common_prefix_lengths(rows[boundaries], rows[boundaries + 1], passes),
            depth,
        )
        return cls(rows, lcp, depth)

    def repeated_rows(self) -> np.ndarray:
        """Return the rows whose suffix shares its first ``depth`` symbols with another suffix."""
        matches_next = self.common >= self.depth
        return self.rows[
            np.append(matches_next, False) | np.append(False, matches_next)
        ]


def find_repeated_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    shard_symbols: int = SHARD_SYMBOLS,
) -> np.ndarray:
    """Return the sorted start positions of all repeated ``window_size``-byte windows in a ragged byte array."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], TERMINATOR)
    string_offsets = offsets + np.arange(len(offsets))
    shard_offsets = string_offsets[
        run_offsets(changes(string_offsets[:-1] // shard_symbols))
    ]
    bwts, suffix_arrays = zip(
        *(compute_bwt(symbols[start:end]) for start, end in pairwise(shard_offsets))
    )
    positions = np.concatenate(
        [
            start + suffix_array
            for start, suffix_array in zip(shard_offsets, suffix_arrays)
        ]
    )
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[positions[ShardMerge.of(bwts, window_size).repeated_rows()]] = True
    return np.flatnonzero(is_repeated[symbols != TERMINATOR])


def _common_prefix_lengths(
    left_rows: np.ndarray, right_rows: np.ndarray, passes: list[tuple]
) -> np.ndarray:
    """Compute LCP lengths by replaying the passes in reverse, skipping the prefix when two rows share a bucket."""
    lcp = np.zeros(len(left_rows), np.int64)
    for prefix_length, bucket_ids, successors in reversed(passes):
        matches = np.flatnonzero(bucket_ids[left_rows] == bucket_ids[right_rows])
        lcp[matches] += prefix_length
        left_rows[matches], right_rows[matches] = (
            successors[left_rows[matches]],
            successors[right_rows[matches]],
        )
    return lcp
