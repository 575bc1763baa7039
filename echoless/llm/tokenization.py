"""Tokenization with a ``tokenizers`` file, encoding each distinct word once instead of once per occurrence."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from echoless.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from echoless.llm.texts import BLANK, TextBatch

# Larger slices have a higher share of repeated words.
TOKENIZER_SLICE_BYTES = 4 << 20
REMEMBERED_PIECES = 400_000
PIECES_PER_CALL = 2048

_SPACE, _STOP, _ALPHANUMERIC = 1, 2, 3
_BYTE_CLASSES = bytes(
    _SPACE * (byte in b" \t\n\r")
    + _STOP * (byte in b"!#$%&*,.:;?")
    + _ALPHANUMERIC * bytes([byte]).isalnum()
    for byte in range(256)
)
_PROBE_TEXT = " It's 12.5%, isn't it?!\r\n\n  \tCafe\u0301 ΟΔΟΣ. x\u00a0 y ,z;'s 東京。 <|endoftext|> a.b:\n1,000 *e* end.\n "


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the folder given by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str | Path) -> Broadcast[str]:
    """Broadcast a tokenizer definition to the executors. Its size depends on the vocabulary, not the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def load_encoder(tokenizer_json: str, end_id: int) -> Encoder:
    """Return this Python worker's cached encoder, so that its word cache is reused across tasks."""
    return Encoder(Tokenizer.from_str(tokenizer_json), end_id)


class Encoder:
    """Caching encoder that returns the ids of ``tokenizer.encode(text, add_special_tokens=False)`` plus ``end_id``.

    Texts are pre-tokenized into pieces at boundaries that word-based tokenizers already use: before whitespace, and
    between a word and its punctuation. Token ids are cached for the most frequent pieces. If pre-tokenization changes
    the ids of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if max(tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
        )
        self._tokenizer, self._end_id = tokenizer, end_id
        self._pieces = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, self.id_type)
        self._lengths = self._uses = np.zeros(0, np.int64)
        self._cuts_words = True
        expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._cuts_words = (
            self.encode(pa.array([_PROBE_TEXT]))[0][:-1].tolist() == expected_ids
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        texts = TextBatch.of(column)
        split_offsets = self._cuts(texts)
        cache_indices = self._slots(binary_array(split_offsets, texts.data))
        lengths = self._lengths[cache_indices]
        token_ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(split_offsets, texts.offsets)
        ]
        self._forget_rare(cache_indices)
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        is_split = np.zeros(len(texts.data) + 1, bool)
        if self._cuts_words:
            byte_classes = texts.translate(_BYTE_CLASSES)
            is_split[1:-1] = (byte_classes[1:] == _SPACE) & (
                texts.byte_kinds()[:-1] != BLANK
            )
            is_split[1:-1] |= (byte_classes[1:] == _STOP) & (
                byte_classes[:-1] == _ALPHANUMERIC
            )
        is_split[texts.offsets] = True
        return np.flatnonzero(is_split)

    def _slots(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any new pieces, then return the cache index of each piece."""
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        token_ids, lengths = [self._ids], [self._lengths]
        for start in range(n_cached, len(encoded.dictionary), PIECES_PER_CALL):
            new_pieces = encoded.dictionary.slice(start, PIECES_PER_CALL).cast(
                pa.large_string()
            )
            new_pieces = new_pieces.to_numpy(zero_copy_only=False).tolist()
            encoding = self._tokenizer.encode(
                new_pieces, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, self.id_type))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(new_pieces)
                )
            )
        self._pieces, self._ids, self._lengths = (
            encoded.dictionary,
            np.concatenate(token_ids),
            np.concatenate(lengths),
        )
        return encoded.indices.to_numpy()[n_cached:].astype(np.int64)

    def _forget_rare(self, used_indices: np.ndarray) -> None:
        counts = np.bincount(used_indices, minlength=len(self._pieces))
        counts[: len(self._uses)] += self._uses
        self._uses = counts
        if len(counts) > REMEMBERED_PIECES:
            top_indices = np.argsort(-counts, kind="stable")[
                : REMEMBERED_PIECES * 2 // 3
            ]
            self._ids = self._ids[
                concat_ranges(
                    lengths_to_offsets(self._lengths)[top_indices],
                    self._lengths[top_indices],
                )
            ]
            self._pieces, self._lengths, self._uses = (
                self._pieces.take(top_indices),
                self._lengths[top_indices],
                counts[top_indices],
            )
