"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram's vector is the element-wise product of its letter vectors,
each rotated by its position. A text's profile is the sum of its n-gram vectors, and a language's prototype is the sum
of its text profiles. A text is assigned the language whose prototype has the highest cosine similarity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.llm.arrays import factorize, mix64, lengths_to_offsets, concat_ranges
from echoless.llm.columns import to_valid_text
from echoless.llm.model_files import load_arrays, save_arrays
from echoless.llm.tasks import Columns, column_function, map_partitions
from echoless.llm.texts import (
    LETTER,
    MARK,
    TextBatch,
    character_kinds,
    code_points,
    window_hashes,
)
from echoless.sources.folders import Location

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
NGRAMS_PER_STEP = 2048

_SPACE_CODE = ord(" ")


@dataclass(frozen=True)
class ProfileSpace:
    """Hyperdimensional text encoder. Letter vectors are derived from code points, so any script can be encoded."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 64 or self.order < 2:
            raise ValueError(
                "dimensions must be a positive multiple of 64, and order at least 2"
            )

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum the text profiles by group. Group IDs are zero-based."""
        letters, starts, counts = self._ngrams(TextBatch.lowered(texts))
        unique_hashes, ngram_ids = factorize(
            window_hashes(letters.astype(np.uint64), self.order)[starts]
        )
        unique_starts = np.empty(len(unique_hashes), np.int64)
        unique_starts[ngram_ids] = starts

        num_groups = group_ids.max() + 1
        flat_idx = ngram_ids * num_groups + np.repeat(group_ids, counts)
        profiles = np.zeros((num_groups, self.dimensions), np.float32)
        # Encode each distinct n-gram once and weight it by its frequency.
        for offset in range(0, len(unique_hashes), NGRAMS_PER_STEP):
            chunk_starts = unique_starts[offset : offset + NGRAMS_PER_STEP]
            chunk_idx = (
                flat_idx[(ngram_ids >= offset) & (ngram_ids < offset + NGRAMS_PER_STEP)]
                - offset * num_groups
            )
            freqs = np.bincount(
                chunk_idx, minlength=len(chunk_starts) * num_groups
            ).reshape(-1, num_groups)
            profiles += freqs.astype(np.float32).T @ self.bind(
                letters[chunk_starts[:, None] + np.arange(self.order)]
            )
        return profiles

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each n-gram, given as a row of code points, as a vector."""
        alphabet, letter_idx = np.unique(ngrams, return_inverse=True)
        vectors = self.letter_vectors(alphabet)
        ngram_vectors = vectors[letter_idx[:, 0]]
        for position in range(1, self.order):
            ngram_vectors *= np.roll(vectors, position, axis=1)[letter_idx[:, position]]
        return ngram_vectors.astype(np.float32)

    def letter_vectors(self, letters: np.ndarray) -> np.ndarray:
        """Return a deterministic pseudorandom vector of +1 and -1 for each code point."""
        seeds = mix64(letters.astype(np.uint64) + np.uint64(self.seed << 32))
        bits = mix64(seeds[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64))
        return np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8) * 2 - 1

    def _ngrams(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return code points with separators collapsed to one space, n-gram start offsets, and n-grams per text."""
        points = code_points(texts.data)
        offsets = texts.character_positions(texts.offsets)
        points = np.insert(points, offsets, _SPACE_CODE)
        offsets = offsets + np.arange(len(offsets))
        categories = character_kinds().take(points)
        has_letter = np.logical_or.reduceat(categories == LETTER, offsets[:-1])
        in_word = (categories == LETTER) | (categories == MARK)
        points[~in_word] = _SPACE_CODE
        keep_idx = np.flatnonzero(in_word[1:] | in_word[:-1]) + 1
        lengths = np.diff(np.searchsorted(keep_idx, offsets, "right"))
        # Left-pad each text with spaces so that its first letters each get an n-gram.
        padding = self.order - 1
        text_starts = lengths_to_offsets(lengths)[:-1]
        letters = np.insert(
            points[keep_idx], np.repeat(text_starts, padding), _SPACE_CODE
        )
        counts = lengths * has_letter
        return (
            letters,
            concat_ranges(text_starts + padding * np.arange(len(text_starts)), counts),
            counts,
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, limited to ``MAX_LANGUAGES`` regardless of corpus size."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, space: ProfileSpace = ProfileSpace()
    ) -> LanguageProfiles:
        """Fit on the full ``text`` of every row with a ``lang`` and at least one letter. Rows are not deduplicated.

        Profiles are pre-aggregated, so only one vector per partition and language is shuffled.
        """
        labelled = documents.select(
            F.col("lang").cast("string").alias("lang"), to_valid_text().alias("text")
        ).dropna()
        partial_sums = map_partitions(
            labelled,
            partial(_sum_by_language, space),
            "lang string, dimension int, weight long",
        )
        totals = partial_sums.groupBy("lang", "dimension").agg(
            F.sum("weight").alias("weight")
        )
        table = totals.limit(MAX_LANGUAGES * space.dimensions + 1).toArrow()
        if len(table) > MAX_LANGUAGES * space.dimensions:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        table = table.sort_by([("lang", "ascending"), ("dimension", "ascending")])
        languages = tuple(table["lang"][:: space.dimensions].to_pylist())
        return cls(
            space, languages, table["weight"].to_numpy().reshape(-1, space.dimensions)
        )

    def save(self, spark: SparkSession, path: Location) -> None:
        """Save the profiles to ``path``, which must not already contain language profiles."""
        arrays = {
            "languages": self.languages,
            "prototypes": self.prototypes,
            **asdict(self.space),
        }
        save_arrays(spark, path, "language_profiles", **arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: Location) -> LanguageProfiles:
        """Load the profiles saved at ``path``."""
        arrays = load_arrays(spark, path, "language_profiles")
        languages = tuple(arrays.pop("languages").tolist())
        prototypes = arrays.pop("prototypes")
        return cls(ProfileSpace(**arrays), languages, prototypes)

    def identify(self, text: str | Column = "text") -> Column:
        """Return a struct column with the predicted ``lang`` and its ``score``, the cosine similarity floored at 0.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties are broken alphabetically. Long texts are not truncated.
        """
        model_bc = SparkSession.active().sparkContext.broadcast(self)
        return column_function(
            lambda texts: model_bc.value.nearest(texts),
            "lang string, score double",
            to_valid_text(text),
        )

    def nearest(self, texts: pa.Array) -> Columns:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        profiles = self.space.bundle(texts, np.arange(len(texts)))
        similarities = np.round(
            _normalize_vectors(profiles) @ _normalize_vectors(self.prototypes).T, 9
        )
        best_idx = np.where(
            profiles.any(axis=1), similarities.argmax(axis=1), len(self.languages)
        )
        return pa.array([*self.languages, UNDETERMINED]).take(
            best_idx
        ), similarities.max(axis=1).clip(0, 1)


def keep_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.1,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Filter to rows whose predicted language is in ``wanted`` with a score of at least ``min_score``.

    ``wanted`` defaults to all fitted languages. Rows are returned unchanged, and ``und`` texts are always dropped.
    For reference, unrelated vectors have a cosine similarity of about 0.02 in 2,048 dimensions.
    """
    allowed = [
        lang
        for lang in (profiles.languages if wanted is None else wanted)
        if lang != UNDETERMINED
    ]
    scored = documents.select(
        F.struct("*").alias("row"), profiles.identify().alias("found")
    )
    return scored.filter(
        F.col("found.lang").isin(allowed) & (F.col("found.score") >= min_score)
    ).select("row.*")


def _sum_by_language(
    space: ProfileSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    sums = defaultdict(lambda: np.zeros(space.dimensions, np.int64))
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        profiles = space.bundle(batch["text"], languages.indices.to_numpy())
        for language, profile in zip(languages.dictionary.to_pylist(), profiles):
            sums[language] += profile.astype(np.int64)
    for language, weights in sums.items():
        if weights.any():
            yield pa.repeat(language, space.dimensions), np.arange(
                space.dimensions
            ), weights


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
