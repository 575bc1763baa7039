"""A quality classifier: random-indexing word vectors, pooled per document and fed to a two-layer network.

Each word has a sparse random index vector, and its word vector is the sum of the index vectors of its neighbours across
the corpus (Kanerva, Kristoferson and Holst, 2000). Words are case-sensitive, and runs of symbols also count as words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    distinct,
    decode_varints,
    list_array,
    mix64,
    offsets_to_row_indices,
    encode_varints,
)
from echoless.llm.columns import select_document_columns, to_valid_text
from echoless.llm.model_files import load_arrays, save_arrays
from echoless.llm.network import MLPClassifier
from echoless.llm.tasks import (
    Columns,
    column_function,
    iter_groups,
    map_partitions,
    map_slices,
)
from echoless.llm.texts import TextBatch
from echoless.sources.folders import Location

# Words are hashed into this many buckets, so the embedding table has the same size for any corpus.
NUM_HASH_BUCKETS = 1 << 16
EMBEDDING_DIM = 64
INDEX_SIGNS = (1, -1, 1, -1)
CONTEXT_WINDOW = 2
NUM_STRIPES = 256
WORDS_PER_STEP = 2048
# One in this many examples is held out for temperature scaling.
CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per hash bucket, or zeros if no word in the bucket had a neighbour."""

    table: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> WordVectors:
        """Sum the context vectors of every word in ``text``. Per-task partial sums are merged by stripe."""
        partial_sums = map_partitions(
            select_document_columns(documents).select("text"),
            _sum_context_vectors,
            "stripe int, sums binary",
        )
        by_stripe = partial_sums.repartition("stripe").sortWithinPartitions("stripe")
        stripes = map_partitions(
            by_stripe, _merge_stripes, "stripe int, sums binary"
        ).toArrow()
        sums = np.zeros(
            (NUM_STRIPES, NUM_HASH_BUCKETS // NUM_STRIPES * EMBEDDING_DIM), np.float32
        )
        for batch in stripes.to_batches():
            sums[batch["stripe"].to_numpy()] = _decode_stripes(batch["sums"])
        sums = sums.reshape(NUM_HASH_BUCKETS, EMBEDDING_DIM)
        return cls(sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1))

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return per-text features: vector mean and std, adjacent-word similarity, distinct-word ratio, log length."""
        words = TextBatch.of(texts).words_and_signs()
        buckets = _slots(words.hashes())
        sums, sum_squares = np.zeros((2, len(texts), EMBEDDING_DIM))
        similarity_sums, n_distinct = np.zeros((2, len(texts), 1))
        for i, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            n_distinct[i] = len(distinct(buckets[start:end]))
            for chunk_start in range(start, end, WORDS_PER_STEP):
                vectors = self.table.take(
                    buckets[chunk_start : min(chunk_start + WORDS_PER_STEP + 1, end)],
                    axis=0,
                )
                chunk = vectors[:WORDS_PER_STEP]
                sums[i] += np.einsum("ij->j", chunk)
                sum_squares[i] += np.einsum("ij,ij->j", chunk, chunk)
                similarity_sums[i] += np.vdot(vectors[1:], vectors[:-1])
        n_words = np.maximum(np.diff(words.offsets), 1)[:, None]
        std = np.sqrt(np.maximum(sum_squares / n_words - (sums / n_words) ** 2, 0))
        return np.hstack(
            [
                sums / n_words,
                std,
                similarity_sums / n_words,
                n_distinct / n_words,
                np.log(n_words),
            ]
        ).astype(np.float32)


@dataclass(frozen=True)
class QualityClassifier:
    """Word vectors and the network that classifies their pooled features."""

    vectors: WordVectors
    network: MLPClassifier

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> QualityClassifier:
        """Fit word vectors on all documents, and the network on ``labels``, which has ``doc_id`` and ``quality``.

        The network is fitted on at most ``max_examples`` labelled documents, sampled by a hash of their id. Labels
        with a null id or a quality other than 0 or 1 are ignored, and multiple labels for one id are averaged. Rows
        with the same id get the same label. With no examples, every score is 0.5. Extra columns are ignored.
        """
        vectors = WordVectors.fit(documents)
        broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)
        valid_labels = labels.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("quality").cast("double"),
        )
        valid_labels = valid_labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("target"))
        sampled_targets = targets.orderBy(F.xxhash64("doc_id")).limit(max_examples)
        labelled_texts = select_document_columns(documents).join(
            F.broadcast(sampled_targets), "doc_id"
        )

        def extract_features(batch: pa.RecordBatch) -> Columns:
            pooled = broadcast_vectors.value.pool(batch["text"])
            return (
                batch["key"],
                batch["target"],
                list_array(pooled.shape[1] * np.arange(len(batch) + 1), pooled.ravel()),
            )

        keyed_texts = labelled_texts.select(
            F.xxhash64("text").alias("key"), "target", "text"
        )
        features_df = map_slices(
            keyed_texts,
            extract_features,
            "key long, target double, features array<float>",
        )
        examples = features_df.orderBy("key", "target").limit(max_examples).toArrow()
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, 2 * EMBEDDING_DIM + 3)
        )
        targets = examples["target"].to_numpy()
        # Split by text hash so that duplicates cannot leak between the training and holdout sets.
        is_holdout = examples["key"].to_numpy() % CALIBRATION_SHARE == 0
        network = MLPClassifier.fit(features[~is_holdout], targets[~is_holdout])
        return cls(
            vectors, network.calibrated(features[is_holdout], targets[is_holdout])
        )

    def save(self, spark: SparkSession, path: Location) -> None:
        """Save the classifier to a folder that does not already contain one."""
        save_arrays(
            spark,
            path,
            "quality_classifier",
            vectors=self.vectors.table,
            **asdict(self.network),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: Location) -> QualityClassifier:
        """Load a saved classifier from a folder."""
        arrays = load_arrays(spark, path, "quality_classifier")
        vectors = WordVectors(arrays.pop("vectors"))
        return cls(vectors, MLPClassifier(**arrays))

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability of quality 1, based only on the full text. Null and empty texts pool to zeros."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> Columns:
            return [
                broadcast_model.value.network.probabilities(
                    broadcast_model.value.vectors.pool(texts)
                )
            ]

        return column_function(score_batch, "score double", to_valid_text(text))[
            "score"
        ]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(NUM_HASH_BUCKETS - 1)).view(np.int64)


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    sums = None
    for batch in batches:
        # The extra row absorbs updates from word pairs that cross a text boundary, and is discarded.
        sums = (
            np.zeros((NUM_HASH_BUCKETS + 1) * EMBEDDING_DIM, np.int32)
            if sums is None
            else sums
        )
        words = TextBatch.of(batch["text"]).words_and_signs()
        hashes = words.hashes()
        text_indices = offsets_to_row_indices(words.offsets)
        row_starts = _slots(hashes) * EMBEDDING_DIM
        index_dims = (mix64(hashes).view(np.uint16) % EMBEDDING_DIM).reshape(
            -1, len(INDEX_SIGNS)
        )
        signs = np.tile(np.array(INDEX_SIGNS, np.int32), len(hashes))
        for distance in range(1, CONTEXT_WINDOW + 1):
            left = slice(None, -distance)
            right = slice(distance, None)
            for word, neighbour in ((left, right), (right, left)):
                target_starts = np.where(
                    text_indices[word] == text_indices[neighbour],
                    row_starts[word],
                    NUM_HASH_BUCKETS * EMBEDDING_DIM,
                )
                flat_indices = (target_starts[:, None] + index_dims[neighbour]).ravel()
                np.add.at(sums, flat_indices, signs[: len(flat_indices)])
    if sums is not None:
        for stripe, values in enumerate(sums[:-EMBEDDING_DIM].reshape(NUM_STRIPES, -1)):
            yield [stripe], _encode_stripe(values.astype(np.int64))


def _merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for stripe, stripe_batches in iter_groups(batches, "stripe"):
        yield [stripe], _encode_stripe(
            sum(_decode_stripes(batch["sums"]).sum(axis=0) for batch in stripe_batches)
        )


def _encode_stripe(values: np.ndarray) -> pa.Array:
    return encode_varints(values << 1 ^ values >> 63)


def _decode_stripes(column: pa.Array) -> np.ndarray:
    zigzag, _ = decode_varints(column)
    return (zigzag >> 1 ^ -(zigzag & 1)).reshape(
        -1, NUM_HASH_BUCKETS // NUM_STRIPES * EMBEDDING_DIM
    )
