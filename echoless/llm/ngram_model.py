"""An n-gram language model over all n-grams of a corpus, stored as a range-partitioned Elias-Fano trie.

No n-gram is pruned, and no process ever holds the whole model. The distinct n-grams of each text block are shuffled to
their ranges. For training, each range sums the counts and writes its file. For scoring, it memory-maps the file and
returns a few bytes per n-gram. Range bounds come from a sample of n-grams and may split a frequent context.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    binary_array,
    binary_values,
    changes,
    decode_varints,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    encode_varints,
)
from echoless.llm.files import mmap_sections, write_sections
from echoless.llm.ngram_trie import (
    MAGIC,
    PROBABILITIES,
    TrieLevel,
    ContextTotals,
    encode_trie,
    lookup_ngrams,
    sort_ngrams,
)
from echoless.llm.scratch import ScratchSpace, store
from echoless.llm.tasks import Columns, iter_groups, map_partitions
from echoless.llm.vocabulary import BOUNDARY, EncodedCorpus
from echoless.sources.folders import Folder, Location, resolve_work_folder

# Additive smoothing for unigram counts. All unknown words share a single pseudo-count.
PSEUDO_COUNT = 0.1
TOKENS_PER_RANGE = 800_000
# Per-range metadata is collected and broadcast, so the range count is capped. Past the cap, ranges grow instead.
MAX_RANGES = 1 << 20
SAMPLES_PER_RANGE = 64

_SCORES_SCHEMA = "doc_id long, learnt boolean, n_tokens long, n_known long, unigram_score double, score double"
_RANGES_SCHEMA = (
    "range int, ngrams binary, counts binary, rare array<long>,"
    " outer array<struct<words:array<long>,count:long,successors:long>>"
)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored in a folder: one file per range, plus an ``index`` of the ranges and the vocabulary.

    Uses interpolated absolute discounting (Ney, Essen and Kneser, 1994) down to additively smoothed unigrams.
    """

    spark: SparkSession
    path: str

    @classmethod
    def fit(
        cls,
        corpus: EncodedCorpus,
        path: Location | None = None,
        order: int = 3,
        tokens_per_range: int = TOKENS_PER_RANGE,
    ) -> NgramModel:
        """Fit on the corpus's training documents and write the model to a new shared folder (scratch by default).

        Duplicate rows are counted each time. The range size does not affect scores.
        """
        if order < 2:
            raise ValueError(f"order must be at least 2, not {order}")
        spark = corpus.blocks.sparkSession
        folder = resolve_work_folder(spark, path)
        broadcast = spark.sparkContext.broadcast
        if (folder / "index").exists():
            raise FileExistsError(f"{folder} already holds a model")
        n_words, n_tokens = corpus.vocabulary.agg(
            F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
        ).first()
        cuts = _sample_range_bounds(
            corpus.blocks, order, max(tokens_per_range, n_tokens // MAX_RANGES)
        )

        with ScratchSpace() as scratch, folder.draft() as index:
            schema = "range int, ngrams binary, counts binary"
            partial_counts = map_partitions(
                corpus.blocks,
                partial(_count_block_ngrams, order, broadcast(cuts)),
                schema,
            )
            range_counts = scratch.store(
                map_partitions(
                    _partition_by_range(partial_counts),
                    partial(_merge_range_counts, order),
                    _RANGES_SCHEMA,
                )
            )
            totals, discounts = _compute_totals_and_discounts(
                range_counts.select("rare", "outer").toArrow(), order
            )
            folder.make()
            write = partial(
                _write_ranges, folder.uri(), order, discounts, broadcast(totals)
            )
            store(
                map_partitions(
                    range_counts.drop("rare", "outer"), write, "range int, file string"
                ),
                index / "files",
            )
            store(corpus.vocabulary, index / "vocabulary")
            sizes = {"order": order, "n_words": n_words, "n_tokens": n_tokens}
            index.write_note({**sizes, "discounts": discounts, "cuts": cuts.tolist()})
            index.rename_to(folder / "index")
        return cls(spark, folder.path)

    def vocabulary(self) -> DataFrame:
        """Return the model's vocabulary, which ``encode_corpus`` uses to encode other documents for scoring."""
        return self.spark.read.parquet(f"{self.path}/index/vocabulary")

    def facts(self) -> dict:
        """Return the metadata: ``order``, ``n_words``, ``n_tokens``, ``discounts`` and ``cuts`` (range bounds)."""
        return (Folder(self.spark, self.path) / "index").note()

    def score(self, corpus: EncodedCorpus) -> DataFrame:
        """Return each row's ``doc_id``, ``learnt``, ``n_tokens``, ``n_known`` and log10 probability under the unigram
        model (``unigram_score``) and the full model (``score``). The corpus must be encoded with the model's vocabulary.

        A null or empty text is scored as just its end token. Long texts are not truncated. Rows with a null or
        duplicate ``doc_id`` are scored separately, extra columns are ignored, and an empty input returns no rows. A
        model fitted on no data has only the unknown token, and scores 0.
        """
        metadata = self.facts()
        folder = Folder(self.spark, self.path).uri()
        order = metadata["order"]
        broadcast = self.spark.sparkContext.broadcast
        cuts = broadcast(np.array(metadata["cuts"], np.int64).reshape(-1, order))
        files = broadcast(
            dict(self.spark.read.parquet(f"{self.path}/index/files").collect())
        )
        smoothed_total = metadata["n_tokens"] + PSEUDO_COUNT * (metadata["n_words"] + 1)

        def score_wave(blocks: DataFrame) -> DataFrame:
            requests = map_partitions(
                blocks,
                partial(_build_lookup_requests, order, cuts),
                "range int, block long, ngrams binary",
            )
            serve = partial(_serve_lookup_requests, folder, order, files)
            responses = map_partitions(
                _partition_by_range(requests),
                serve,
                "range int, block long, codes binary",
            )
            sorted_codes = F.sort_array(F.collect_list(F.struct("range", "codes")))[
                "codes"
            ].alias("codes")
            blocks_with_codes = blocks.join(
                responses.repartition("block").groupBy("block").agg(sorted_codes),
                "block",
            )
            return store(
                map_partitions(
                    blocks_with_codes,
                    partial(_score_blocks, order, smoothed_total),
                    _SCORES_SCHEMA,
                )
            )

        return reduce(lambda acc, df: acc.union(df), map(score_wave, corpus.waves))


class _Block:
    """A decoded row of an encoded corpus."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.row = row
        self.slots = decode_varints(row["tokens"])[0]
        self.offsets = np.append(0, np.flatnonzero(self.slots == BOUNDARY) + 1)

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
        return (cls(batch.slice(i, 1)) for batch in batches for i in range(len(batch)))

    def ngrams(self, order: int) -> np.ndarray:
        """Return one n-gram per token, with that token second. Positions past the text's end are ``BOUNDARY``."""
        tokens = decode_varints(self.row["ids"])[0][self.slots]
        ngrams = np.stack([np.roll(tokens, 1 - position) for position in range(order)])
        for position in range(2, order):
            ngrams[position, ngrams[position - 1] == BOUNDARY] = BOUNDARY
        return ngrams

    def learnt_ngrams(self, order: int) -> np.ndarray:
        is_training = self.row["learnt"].flatten().to_numpy(zero_copy_only=False)
        return self.ngrams(order).compress(
            np.repeat(is_training, np.diff(self.offsets)), axis=1
        )


def _sample_range_bounds(
    blocks: DataFrame, order: int, tokens_per_range: int
) -> np.ndarray:
    """Sample the lower bound of every range except the first, one n-gram per row."""
    stride = max(1, tokens_per_range // SAMPLES_PER_RANGE)

    def sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _Block.each(batches):
            ngrams = block.learnt_ngrams(order)[
                :, block.row["phase"][0].as_py() :: stride
            ]
            yield [list_array(order * np.arange(ngrams.shape[1] + 1), ngrams.T.ravel())]

    with ScratchSpace() as scratch:
        blocks_with_phase = blocks.withColumn(
            "phase", F.pmod(F.xxhash64("block"), F.lit(stride))
        )
        samples = scratch.store(
            map_partitions(blocks_with_phase, sample_ngrams, "ngram array<long>")
        )
        numbered = samples.orderBy("ngram", F.monotonically_increasing_id())
        numbered = numbered.withColumn("number", F.monotonically_increasing_id())
        cuts = numbered.filter(
            F.col("number") % (tokens_per_range // stride) == 0
        ).toArrow()["ngram"]
    return np.unique(
        cuts.combine_chunks().flatten().to_numpy().reshape(-1, order), axis=0
    )


def _partition_by_range(df: DataFrame) -> DataFrame:
    return df.repartition("range").sortWithinPartitions("range")


def _route_ngrams(
    ngrams: np.ndarray, cuts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Assign sorted n-grams to ranges. Return the range ids, their offsets and each range's packed n-grams."""
    order, n_ngrams = ngrams.shape
    keys, bound_keys = (
        np.ascontiguousarray(rows, ">i8").view(f"S{8 * order}").ravel()
        for rows in (ngrams.T, cuts)
    )
    if len(cuts) < n_ngrams:
        range_ids = offsets_to_row_indices(
            np.concatenate([[0], np.searchsorted(keys, bound_keys), [n_ngrams]])
        )
    else:
        range_ids = np.searchsorted(bound_keys, keys, "right")
    offsets = run_offsets(changes(range_ids))
    return range_ids[offsets[:-1]], offsets, _pack_ngrams(ngrams, offsets)


def _pack_ngrams(ngrams: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode runs of sorted n-grams, delta-encoding the first word of each n-gram within a run."""
    rows = ngrams.T.copy()
    rows[1:, 0] = np.diff(ngrams[0])
    rows[offsets[:-1], 0] = ngrams[0, offsets[:-1]]
    return encode_varints(rows.ravel(), offsets * len(ngrams))


def _unpack_ngrams(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    values, offsets = decode_varints(column)
    ngrams = values.reshape(-1, order).T.copy()
    offsets = offsets // order
    prefix_sums = lengths_to_offsets(ngrams[0])
    ngrams[0] = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return ngrams, offsets


def _count_block_ngrams(
    order: int, cuts: Broadcast[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in _Block.each(batches):
        ngrams, inverse = sort_ngrams(block.learnt_ngrams(order))
        range_ids, offsets, packed = _route_ngrams(ngrams, cuts.value)
        yield range_ids, packed, encode_varints(np.bincount(inverse), offsets)


def _merge_range_counts(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each range's n-grams and counts, how many interior nodes occur once and twice, and its edge contexts."""
    for range_id, range_batches in iter_groups(batches, "range"):
        partial_counts, merge_threshold = [], 2 * TOKENS_PER_RANGE
        for batch in range_batches:
            partial_counts.append(
                (
                    _unpack_ngrams(batch["ngrams"], order)[0],
                    decode_varints(batch["counts"])[0],
                )
            )
            # Every block may emit the same n-grams, so merge the counts incrementally.
            if sum(len(counts) for _, counts in partial_counts) > merge_threshold:
                partial_counts = [_sum_partial_counts(partial_counts)]
                merge_threshold = max(merge_threshold, 2 * len(partial_counts[0][1]))
        ngrams, counts = _sum_partial_counts(partial_counts)

        counts_of_counts, edge_contexts = [], []
        for depth, level in enumerate(TrieLevel.all_of(ngrams, counts)):
            is_context = depth + 1 < order
            is_padded = (ngrams[1:depth, level.first] == BOUNDARY).any(axis=0)
            interior_counts = (level.counts * ~is_padded)[
                slice(1, -1) if is_context else slice(None)
            ]
            counts_of_counts += [
                np.count_nonzero(interior_counts == 1),
                np.count_nonzero(interior_counts == 2),
            ]
            for words, node in (
                level.outer_nodes(ngrams, depth).items() if is_context else ()
            ):
                edge_contexts.append(
                    (
                        words,
                        level.counts[node],
                        level.pointers[node + 1] - level.pointers[node],
                    )
                )
        yield [range_id], _pack_ngrams(
            ngrams, np.array([0, len(counts)])
        ), encode_varints(counts), [counts_of_counts], [edge_contexts]


def _sum_partial_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the partial counts by n-gram, clearing the input list to free its memory."""
    ngrams, counts = (np.concatenate(parts, axis=-1) for parts in zip(*partial_counts))
    partial_counts.clear()
    ngrams, inverse = sort_ngrams(ngrams)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


def _compute_totals_and_discounts(
    range_stats: pa.Table, order: int
) -> tuple[ContextTotals, list[float]]:
    """Merge contexts split across ranges, and estimate each order's discount from n-grams seen once and twice."""
    counts, successors = Counter(), Counter()
    for context in range_stats["outer"].combine_chunks().flatten().to_pylist():
        words = tuple(context["words"])
        if words in counts:
            successors[
                words[:-1]
            ] -= 1  # Another range already counted it as a successor of its parent context.
        counts[words] += context["count"]
        successors[words] += context["successors"]
    counts_of_counts = (
        range_stats["rare"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, order, 2)
        .sum(axis=0)
    )
    for words, count in counts.items():
        if count <= 2 and BOUNDARY not in words[1:-1]:
            counts_of_counts[len(words) - 1, count - 1] += 1
    n1, n2 = counts_of_counts[1:].T + 1
    return {words: (counts[words], successors[words]) for words in counts}, (
        n1 / (n1 + 2 * n2)
    ).tolist()


def _write_ranges(
    folder: str,
    order: int,
    discounts: list[float],
    totals: Broadcast[ContextTotals],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        ngrams = _unpack_ngrams(row["ngrams"], order)[0]
        counts = decode_varints(row["counts"])[0]
        yield row["range"], [
            write_sections(
                folder, MAGIC, encode_trie(ngrams, counts, discounts, totals.value)
            )
        ]


def _build_lookup_requests(
    order: int, cuts: Broadcast[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in _Block.each(batches):
        range_ids, _, packed = _route_ngrams(
            sort_ngrams(block.ngrams(order))[0], cuts.value
        )
        yield range_ids, pa.repeat(block.row["block"][0], len(range_ids)), packed


def _serve_lookup_requests(
    folder: str, order: int, files: Broadcast[dict], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for range_id, requests in iter_groups(batches, "range"):
        sections = (
            mmap_sections(f"{folder}/{files.value[range_id]}", MAGIC)
            if range_id in files.value
            else []
        )
        for batch in requests:
            ngrams, offsets = _unpack_ngrams(batch["ngrams"], order)
            codes = lookup_ngrams(sections, ngrams)
            yield batch["range"], batch["block"], binary_array(
                offsets * codes.shape[1], codes.ravel()
            )


def _score_blocks(
    order: int, smoothed_total: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in _Block.each(batches):
        # Responses are in request order, so sorting the n-grams again maps them back to tokens.
        codes = binary_values(block.row["codes"].flatten())[0].reshape(-1, order - 1, 2)
        codes = codes.take(sort_ngrams(block.ngrams(order))[1], axis=0)
        counts, starts = (
            decode_varints(block.row["counts"])[0][block.slots],
            block.offsets[:-1],
        )
        position_in_text = np.arange(len(counts)) - np.repeat(
            starts, np.diff(block.offsets)
        )
        probs = unigram_probs = (counts + PSEUDO_COUNT) / smoothed_total
        for lag in range(order - 1):
            backoff_weights, discounted_probs = PROBABILITIES[
                np.roll(codes[:, lag], lag, axis=0)
            ].T
            probs = np.where(
                position_in_text >= lag,
                discounted_probs + backoff_weights * probs,
                probs,
            )
        yield (
            *(
                block.row["doc_ids"].flatten(),
                block.row["learnt"].flatten(),
                np.diff(block.offsets),
            ),
            np.add.reduceat(counts > 0, starts, dtype=np.int64),
            *(
                np.add.reduceat(np.log10(values), starts)
                for values in (unigram_probs, probs)
            ),
        )
