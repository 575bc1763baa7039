"""One range of an Elias-Fano encoded n-gram trie (Pibiri and Venturini, "Efficient data structures for massive
n-gram datasets", 2017).

Level k has one node per distinct prefix of k + 1 words, in sorted order. Each level has four sections:

- word ids, each offset by the last value of the previous context so that the whole level is monotonic;
- one byte per node, the quantised discounted probability of the word given its context;
- pointers to each node's first child in the next level, which are already monotonic;
- one byte per node, its quantised backoff weight as a context, applied to the next shorter context.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from echoless.llm.arrays import (
    changes,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from echoless.llm.elias_fano import EliasFano

MAGIC = b"NGRAMS01"
SECTIONS_PER_LEVEL = 4

# Code c decodes to 10 ** -((c / 64) ** 2): accurate to 5% above 0.01, and down to 1e-15. The last code decodes to 0.
CERTAIN, NEVER = 0, 255
PROBABILITIES = np.append(10 ** -((np.arange(NEVER) / 64) ** 2), 0)

# Maps each context that may span ranges to its global count and its global number of distinct successors.
ContextTotals = Mapping[tuple[int, ...], tuple[int, int]]


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to one-byte codes."""
    return np.minimum(
        np.rint(64 * np.sqrt(np.abs(np.log10(probabilities)))), NEVER - 1
    ).astype(np.uint8)


def sort_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the inverse indices, like ``np.unique``. Each column is an n-gram."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    for words in ngrams:
        words = words - (words.min() if len(words) else 0)
        radix = int(words.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + words
    sort_order = np.argsort(keys)
    is_run_start = changes(keys[sort_order])
    inverse = np.empty(len(keys), np.int64)
    inverse[sort_order] = np.cumsum(is_run_start) - 1
    return ngrams.take(sort_order[is_run_start], axis=1), inverse


@dataclass(frozen=True)
class TrieLevel:
    """One trie level: the index of each node's ``first`` n-gram, the node ``counts`` and the child ``pointers``."""

    first: np.ndarray
    counts: np.ndarray
    pointers: np.ndarray

    @classmethod
    def all_of(cls, ngrams: np.ndarray, counts: np.ndarray) -> list[TrieLevel]:
        """Build all trie levels from sorted distinct n-grams."""
        is_node_start = np.logical_or.accumulate([changes(words) for words in ngrams])
        cumulative_counts = lengths_to_offsets(counts)
        level_offsets = [run_offsets(mask) for mask in is_node_start]
        pointers = [
            run_offsets(mask[child_offsets[:-1]])
            for mask, child_offsets in zip(is_node_start, level_offsets[1:])
        ] + [np.zeros(1, np.int64)]
        return [
            cls(offsets[:-1], np.diff(cumulative_counts[offsets]), child_pointers)
            for offsets, child_pointers in zip(level_offsets, pointers)
        ]

    def outer_nodes(self, ngrams: np.ndarray, depth: int) -> dict[tuple[int, ...], int]:
        """Return the first and last nodes, keyed by their words. Only these edge nodes can span ranges."""
        return {
            tuple(ngrams[: depth + 1, self.first[node]].tolist()): node
            for node in (0, len(self.first) - 1)
        }


def encode_trie(
    ngrams: np.ndarray,
    counts: np.ndarray,
    discounts: Sequence[float],
    totals: ContextTotals,
) -> list[np.ndarray]:
    """Encode a range as trie sections, smoothed by absolute discounting. ``discounts`` starts at bigrams."""
    levels = TrieLevel.all_of(ngrams, counts)
    sections = []
    pointers = np.array([0, len(levels[0].first)])
    discounted_probs = np.zeros(0)
    successors = [np.diff(level.pointers) for level in levels]
    for depth, level in enumerate(levels[:-1]):
        for words, node in level.outer_nodes(ngrams, depth).items():
            level.counts[node], successors[depth][node] = totals[words]

    for depth, level in enumerate(levels):
        words = ngrams[depth, level.first] + 1
        monotonic_ids = (
            words
            + lengths_to_offsets(words[pointers[1:] - 1])[
                offsets_to_row_indices(pointers)
            ]
        )
        sections += [
            EliasFano.encode(monotonic_ids).words,
            quantise(discounted_probs),
            EliasFano.encode(level.pointers).words,
        ]
        if depth + 1 < len(levels):
            sections.append(
                quantise(discounts[depth] * successors[depth] / level.counts)
            )
            pointers = level.pointers
            discounted_probs = (
                levels[depth + 1].counts - discounts[depth]
            ) / np.repeat(level.counts, np.diff(pointers))
    return [*sections, np.zeros(0, np.uint8)]


def lookup_ngrams(sections: Sequence[np.ndarray], ngrams: np.ndarray) -> np.ndarray:
    """Return the quantised backoff weight and next-word discounted probability for each context of each n-gram,
    shortest context first. An unseen context has backoff weight 1, and an unseen word has discounted probability 0.
    """
    order, n_ngrams = ngrams.shape
    codes = np.tile(np.array([CERTAIN, NEVER], np.uint8), (n_ngrams, order - 1, 1))
    active = np.arange(n_ngrams)
    bases = np.zeros(n_ngrams, np.int64)
    is_run_start = np.zeros(n_ngrams, bool)
    ends = np.full(n_ngrams, np.iinfo(np.int64).max)
    for depth in range(len(sections) // SECTIONS_PER_LEVEL):
        words, prob_codes, pointers, backoff_codes = sections[
            SECTIONS_PER_LEVEL * depth : SECTIONS_PER_LEVEL * (depth + 1)
        ]
        # Adjacent n-grams with the same prefix share one lookup.
        is_run_start |= changes(ngrams[depth])
        run_starts = np.flatnonzero(is_run_start[active])
        nodes, is_equal = EliasFano(words).successor(
            bases[run_starts] + ngrams[depth, active[run_starts]] + 1
        )
        is_found = is_equal & (nodes < ends[run_starts])
        run_lengths = np.diff(run_starts, append=len(active))
        active = active[np.repeat(is_found, run_lengths)]
        nodes = nodes[is_found]
        run_lengths = run_lengths[is_found]
        if depth:
            codes[active, depth - 1, 1] = np.repeat(prob_codes[nodes], run_lengths)
        if depth + 1 < order:
            codes[active, depth, 0] = np.repeat(backoff_codes[nodes], run_lengths)
            child_start = EliasFano(pointers)[nodes]
            child_end = EliasFano(pointers)[nodes + 1]
            base = EliasFano(sections[SECTIONS_PER_LEVEL * (depth + 1)])[
                np.maximum(child_start - 1, 0)
            ] * (child_start > 0)
            bases = np.repeat(base, run_lengths)
            ends = np.repeat(child_end, run_lengths)
    return codes.reshape(n_ngrams, 2 * (order - 1))
