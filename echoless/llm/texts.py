"""Vectorized word tokenization and hashing for batches of texts stored in a single byte array."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from echoless.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    binary_values,
    mix64,
    nonzero_runs,
    lengths_to_offsets,
    concat_ranges,
)

BLANK, LETTER, DIGIT, SIGN, MARK = range(5)

_KIND_OF_CATEGORY = {"L": LETTER, "N": DIGIT, "M": MARK}
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_CHARACTER_WIDTHS = bytes(
    1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0) for byte in range(256)
)


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to BLANK, LETTER, DIGIT, combining MARK or SIGN (anything else)."""
    characters = map(chr, range(sys.maxunicode + 1))
    kinds = (
        (
            BLANK
            if c.isspace()
            else _KIND_OF_CATEGORY.get(unicodedata.category(c)[0], SIGN)
        )
        for c in characters
    )
    return np.fromiter(kinds, np.uint8)


@dataclass(frozen=True)
class TextBatch:
    """UTF-8 texts in a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a batch from a string or binary column. Nulls are treated as empty texts."""
        return cls(*binary_values(column))

    @classmethod
    def lowered(cls, column: pa.Array) -> TextBatch:
        """Create a lowercased batch from a string column, preserving each text's code point count."""
        return cls.of(pc.utf8_lower(column))

    def spaced_words(self) -> WordSpans:
        """Tokenize on ASCII whitespace."""
        return WordSpans(
            self, *nonzero_runs(self.translate(_NON_WHITESPACE_TABLE), self.offsets)
        )

    def plain_words(self) -> WordSpans:
        """Tokenize into alphanumeric runs."""
        return WordSpans(self, *nonzero_runs(self.byte_kinds() == LETTER, self.offsets))

    def words_and_signs(self) -> WordSpans:
        """Tokenize into alphanumeric runs and runs of punctuation or symbols."""
        return WordSpans(self, *nonzero_runs(self.byte_kinds(), self.offsets))

    def byte_kinds(self) -> np.ndarray:
        """Classify each byte by its character as BLANK, SIGN or LETTER, which covers all word characters."""
        coarse_kinds = np.array([BLANK, LETTER, LETTER, SIGN, LETTER], np.uint8)
        kinds = self.translate(coarse_kinds[character_kinds()[:256]].tobytes()).copy()
        non_ascii_idx = np.flatnonzero(self.data >= 0x80)
        non_ascii_bytes = self.data[non_ascii_idx]
        kinds[non_ascii_idx] = coarse_kinds[
            character_kinds()[code_points(non_ascii_bytes)]
        ][np.cumsum(non_ascii_bytes >= 0xC0) - 1]
        return kinds

    def character_positions(self, byte_positions: np.ndarray) -> np.ndarray:
        """Convert byte offsets within the batch to code point offsets."""
        return byte_positions - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), byte_positions
        )

    def translate(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-byte lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def octets(self) -> np.ndarray:
        """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the batch."""
        return np.ndarray(
            len(self.data) + 1,
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = self.texts.octets()
        lengths = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_blocks)
        block_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = (
            blocks[self.starts[word_idx] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            mix64(mix64(tail_blocks) + block_offsets.view(np.uint64)),
            lengths_to_offsets(n_tail_blocks)[:-1],
        )
        return hashes

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as an Arrow binary array."""
        lengths = self.ends - self.starts
        return binary_array(
            lengths_to_offsets(lengths),
            self.texts.data[concat_ranges(self.starts, lengths)],
        )

    def prefixes(self, n_chars: int) -> WordSpans:
        """Return the spans truncated to the first ``n_chars`` code points of each word."""
        widths = self.texts.translate(_CHARACTER_WIDTHS)
        ends = self.starts
        for _ in range(n_chars):
            ends = np.minimum(ends + widths.take(ends, mode="clip"), self.ends)
        return WordSpans(self.texts, self.starts, ends, self.offsets)


def code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` word hashes."""
    n_windows = max(0, len(hashes) - size + 1)
    windows = hashes[:n_windows].copy()
    for step in range(1, size):
        windows *= GOLDEN_GAMMA
        windows += hashes[step : step + n_windows]
    return windows


def shingles(words: WordSpans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``size``-word shingle hashes and per-text offsets. A shorter text with any words yields one shingle."""
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that its last windows do not extend into the next text.
    starts = words.offsets + (size - 1) * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()
    counts = np.maximum(lengths - size + 1, lengths > 0)
    return window_hashes(padded, size)[
        concat_ranges(starts[:-1], counts)
    ], lengths_to_offsets(counts)
