"""Exact substring deduplication (Lee et al., 2022) by merging Burrows-Wheeler transforms (BWTs).

Traversing a corpus-wide BWT would need a shuffle per step, so the work is first split into independent buckets.
A window's anchor (its minimizer) is the minimum hash over its fixed-length substrings, so equal windows have equal
anchors. Consecutive windows with the same anchor form a segment. Segments whose anchor occurs more than once are
bucketed by anchor, and each bucket merges the BWTs of its shards to find the repeats.
Anchors are only used for partitioning: windows are compared by their bytes.

The segments of a skewed anchor are processed recursively as a separate corpus, with longer anchors. An anchor as long
as the window is shared only by exact duplicates, which are sent only once, so no bucket grows with the corpus.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    binary_values,
    changes,
    list_array,
    mix64,
    nonzero_runs,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from echoless.llm.bwt import find_repeated_windows
from echoless.llm.columns import text_digest, top_n_per_key, let
from echoless.llm.scratch import ScratchSpace, store
from echoless.llm.tasks import Columns, map_groups, map_slices
from echoless.llm.texts import TextBatch
from echoless.operators.skew import find_hot_keys, salted_lookup_join

BUCKET_BYTES = 1 << 17
SKEW_THRESHOLD_SEGMENTS = 4096
# Anchor length at each recursion level, as a fraction of the window size.
ANCHOR_SIZE_RATIOS = (0.32, 0.88, 1.0, 1.0)

_ANCHOR_SLICE_BYTES = 1 << 17
_SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    crowded_segments: int = SKEW_THRESHOLD_SEGMENTS,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that repeats within or across documents.

    Each output row has ``doc_id``, the UTF-8 length ``n_bytes``, the maximal removed ``spans`` (``start`` to ``end``),
    and the ``kept`` bytes, which may end mid-character. All occurrences are removed, including the first. Matches are
    computed on the original input and never cross document boundaries.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Duplicate rows count as separate
    occurrences, and ``doc_id`` may be null or non-unique. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be at least 1, not {min_bytes}")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = documents.select(
        F.col("doc_id").cast("long").alias("origin"), content.alias("bytes")
    )
    anchor_sizes = [max(1, int(ratio * min_bytes)) for ratio in ANCHOR_SIZE_RATIOS]
    texts_with_spans = _with_repeated_spans(
        texts, min_bytes, anchor_sizes, crowded_segments
    )
    return map_slices(
        texts_with_spans,
        _remove_spans,
        f"doc_id long, n_bytes long, spans {_SPANS_SCHEMA}, kept binary",
    )


def _with_repeated_spans(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], crowded_segments: int
) -> DataFrame:
    """Add a ``spans`` column of repeated, possibly overlapping byte ranges to rows with ``bytes`` and ``origin``."""
    texts = texts.withColumn("digest", text_digest("bytes"))
    long_texts = texts.filter(F.length("bytes") >= window).select("digest", "bytes")
    with ScratchSpace() as scratch:
        text_lengths = scratch.store(
            long_texts.select("digest", F.length("bytes").alias("end"))
        )
        hot_keys = find_hot_keys(text_lengths, ["digest"])
        duplicates = text_lengths.groupBy("digest", "end").count().filter("count > 1")
        span_dfs = [duplicates.select("digest", F.lit(0).alias("start"), "end")]

        skew_threshold = crowded_segments if anchor_sizes[1:] else None
        segments = _find_shared_segments(
            long_texts, window, anchor_sizes[0], skew_threshold, scratch
        )
        bytes_by_skew = dict(segments.groupBy("crowded").sum("length").collect())
        if False in bytes_by_skew:
            bucket = F.pmod(
                F.xxhash64("anchor"), F.lit(1 + bytes_by_skew[False] // BUCKET_BYTES)
            ).alias("bucket")
            buckets = segments.filter("NOT crowded").select(
                bucket, "digest", "start", "bytes"
            )
            span_dfs.append(
                map_groups(
                    buckets,
                    "bucket",
                    partial(_find_repeated_spans, window),
                    "digest binary, start int, end int",
                )
            )
        if True in bytes_by_skew:
            skewed_segments = segments.filter("crowded").selectExpr(
                "digest AS origin", "start AS shift", "bytes"
            )
            skewed_spans = _with_repeated_spans(
                skewed_segments, window, anchor_sizes[1:], crowded_segments
            )
            skewed_spans = skewed_spans.select("origin", "shift", F.inline("spans"))
            span_dfs.append(
                skewed_spans.selectExpr("origin", "shift + start", "shift + end")
            )

        spans = reduce(lambda acc, df: acc.union(df), span_dfs)
        spans = store(
            spans.groupBy("digest").agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            )
        )
    return salted_lookup_join(
        texts, spans, ["digest"], ["origin"], "left", crowds=hot_keys
    ).drop("digest")


def _find_shared_segments(
    texts: DataFrame,
    window: int,
    anchor_size: int,
    skew_threshold: int | None,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return segments of distinct texts whose anchor repeats, flagged ``crowded`` above ``skew_threshold`` times."""
    with ScratchSpace() as local_scratch:
        schema = "digest binary, segments array<struct<anchor:long,start:int,length:int,places:int>>"
        segmented = map_slices(
            texts,
            partial(_segment_texts, window, anchor_size),
            schema,
            _ANCHOR_SLICE_BYTES,
        )
        segmented = local_scratch.store(
            top_n_per_key(segmented, "digest").withColumn(
                "text", F.monotonically_increasing_id()
            )
        )
        segments = segmented.select("text", F.inline("segments"))
        shared_anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("places").alias("total"))
            .filter("total > 1")
        )
        shared_anchors = shared_anchors.select(
            "anchor",
            (
                F.lit(False)
                if skew_threshold is None
                else F.col("total") > skew_threshold
            ).alias("crowded"),
        )
        candidates = salted_lookup_join(
            segments.drop("places"), shared_anchors, ["anchor"], ["text", "start"]
        )
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("start", "length", "anchor", "crowded"))
        )
        candidates = (
            candidates.repartition("text")
            .groupBy("text")
            .agg(sorted_segments.alias("cuts"))
        )
        candidates = scratch.store(
            candidates.join(segmented.select("text", "digest"), "text").drop("text")
        )

    def extract_segments(content: Column) -> Column:
        return F.transform(
            "cuts",
            lambda seg: seg.withField(
                "bytes", content.substr(seg["start"] + 1, seg["length"])
            ),
        )

    candidate_texts = top_n_per_key(texts, "digest").join(candidates, "digest")
    return scratch.store(
        candidate_texts.select(
            "digest", F.inline(let(F.col("bytes"), extract_segments))
        )
    )


def _segment_texts(window: int, anchor_size: int, rows: pa.RecordBatch) -> Columns:
    """Split each text into segments. ``places`` is 2 if the anchor has several positions in the segment, else 1."""
    texts = TextBatch.of(rows["bytes"])
    hashes_per_window = window - anchor_size + 1
    hashes = texts.octets()[:-1] << np.uint64(8 * max(0, 8 - anchor_size))
    for step in _doubling_steps(min(8, anchor_size), anchor_size):
        hashes *= GOLDEN_GAMMA
        hashes = (hashes ^ hashes >> 29)[:-step] * GOLDEN_GAMMA + hashes[step:]
    hashes = mix64(hashes)
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, hashes_per_window):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    # Group consecutive windows by anchor position, then by anchor value. Skip windows that cross a text boundary.
    is_boundary = np.append(changes(minimizers[: len(texts.data) - window + 1]), True)
    is_boundary[texts.offsets[:-1]] = is_boundary[texts.offsets[1:] - window + 1] = True
    bounds = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    in_text = bounds[:-1] + window <= texts.offsets[text_idx + 1]
    text_idx = text_idx[in_text]
    run_start = bounds[:-1][in_text]
    run_end = bounds[1:][in_text]
    anchor = hashes[minimizers[run_start] & 0xFFFFFFFF].view(np.int64)
    runs = run_offsets(changes(anchor) | changes(text_idx))
    text_idx = text_idx[runs[:-1]]
    anchor = anchor[runs[:-1]]
    run_start = run_start[runs[:-1]]
    run_end = run_end[runs[1:] - 1]

    # Only periodic text has runs longer than hashes_per_window. Split them to bound the segment length.
    counts = -((run_start - run_end) // hashes_per_window)
    run_idx = offsets_to_row_indices(lengths_to_offsets(counts))
    start = run_start[run_idx] + hashes_per_window * concat_ranges(0, counts)
    length = np.minimum(hashes_per_window, run_end[run_idx] - start) + window - 1
    fields = (
        anchor[run_idx],
        start - texts.offsets[text_idx[run_idx]],
        length,
        np.minimum(np.diff(runs), 2)[run_idx],
    )
    segments = pa.StructArray.from_arrays(
        fields, ["anchor", "start", "length", "places"]
    )
    return rows["digest"], list_array(
        np.searchsorted(text_idx[run_idx], np.arange(len(rows) + 1)), segments
    )


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a rolling aggregate from ``width`` to ``target_width`` positions by doubling."""
    step = min(width, target_width - width)
    return [step, *_doubling_steps(width + step, target_width)] if step else []


def _find_repeated_spans(window: int, bucket: pa.Table) -> Columns:
    """Find the repeated spans in a bucket. Duplicate segments enter the BWT once and are marked as fully repeated."""
    encoded = bucket["bytes"].combine_chunks().dictionary_encode()
    dict_indices, (data, offsets) = encoded.indices.to_numpy(), binary_values(
        encoded.dictionary
    )
    duplicate_idx = np.flatnonzero(np.bincount(dict_indices) > 1)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[find_repeated_windows(data, offsets, window)] = True
    is_repeated[
        concat_ranges(
            offsets[duplicate_idx], np.diff(offsets)[duplicate_idx] - window + 1
        )
    ] = True

    run_start, run_end, runs = nonzero_runs(is_repeated, offsets)
    counts = np.diff(runs)[dict_indices]
    segment_idx = offsets_to_row_indices(lengths_to_offsets(counts))
    run_idx = concat_ranges(runs[dict_indices], counts)
    shift = (bucket["start"].to_numpy() - offsets[dict_indices])[segment_idx]
    return (
        bucket["digest"].take(segment_idx),
        run_start[run_idx] + shift,
        run_end[run_idx] + window - 1 + shift,
    )


def _remove_spans(rows: pa.RecordBatch) -> Columns:
    data, offsets = binary_values(rows["bytes"])
    spans = rows["spans"].flatten()
    text_starts = offsets[rows["spans"].value_parent_indices().to_numpy()]
    coverage = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage, text_starts + spans.field("start").to_numpy(), np.int32(1))
    np.add.at(coverage, text_starts + spans.field("end").to_numpy(), np.int32(-1))
    is_removed = np.cumsum(coverage, out=coverage)[:-1] > 0

    start, end, runs = nonzero_runs(is_removed, offsets)
    text_starts = offsets[offsets_to_row_indices(runs)]
    merged_spans = pa.StructArray.from_arrays(
        [start - text_starts, end - text_starts], ["start", "end"]
    )
    remaining_bytes = binary_array(
        offsets - lengths_to_offsets(end - start)[runs], data[~is_removed]
    )
    return (
        rows["origin"],
        np.diff(offsets),
        list_array(runs, merged_spans),
        remaining_bytes,
    )
