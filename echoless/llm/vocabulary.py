"""Encode a corpus as blocks of word ids by joining each block's distinct words once to a vocabulary of any size."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.llm.arrays import list_array, lengths_to_offsets, encode_varints
from echoless.llm.columns import select_document_columns, with_partition_start
from echoless.llm.scratch import ScratchSpace, store
from echoless.llm.tasks import Columns, map_slices
from echoless.llm.texts import TextBatch

BLOCK_BYTES = 4 << 20
# The vocabulary join runs in this many passes to limit the shuffle data on disk at any one time.
WAVES = 3
# Reserved ids: the boundary token, which ends a text and precedes its first word, and out-of-vocabulary words.
BOUNDARY, UNKNOWN = 0, 1

_BLOCKS_SCHEMA = "doc_ids array<long>, learnt array<boolean>, tokens binary, words array<binary>, uses array<long>"


@dataclass(frozen=True)
class EncodedCorpus:
    """A dictionary-encoded corpus and its vocabulary.

    ``vocabulary`` contains each training ``word`` with its ``id`` and ``count``; more frequent words have lower ids.

    Each row of ``blocks`` holds a few megabytes of whole documents: a ``block`` id, the ``doc_ids``, ``learnt`` flags
    marking the training documents, and ``tokens`` as indices into the block-local ``ids`` and ``counts``.
    """

    vocabulary: DataFrame
    waves: tuple[DataFrame, ...]

    @property
    def blocks(self) -> DataFrame:
        """The union of the blocks from all join passes."""
        return reduce(lambda acc, df: acc.union(df), self.waves)


def encode_corpus(
    documents: DataFrame,
    learn: Column | None = None,
    vocabulary: DataFrame | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> EncodedCorpus:
    """Encode documents as word ids.

    Each text is ASCII-lowercased, split on ASCII whitespace, and terminated with the boundary token (the empty word).
    If no ``vocabulary`` is given, it is built from the rows where ``learn`` is true (all rows by default).
    """
    learn = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    with ScratchSpace() as scratch:
        blocks = map_slices(
            select_document_columns(documents, learn.alias("learnt")),
            _tokenize_block,
            _BLOCKS_SCHEMA,
            block_bytes,
        )
        blocks = scratch.store(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        if vocabulary is None:
            word_counts = (
                blocks.select(F.inline(F.arrays_zip("words", "uses")))
                .toDF("word", "uses")
                .filter("uses > 0")
            )
            vocabulary = _assign_word_ids(
                word_counts.groupBy("word").agg(F.sum("uses").alias("count"))
            )
        buckets = (
            blocks.filter(F.pmod(F.xxhash64("block"), F.lit(WAVES)) == bucket_id)
            for bucket_id in range(WAVES)
        )
        return EncodedCorpus(
            vocabulary,
            tuple(store(_with_word_ids(bucket, vocabulary)) for bucket in buckets),
        )


def _with_word_ids(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join word ids and counts to each block. Words are distinct within a block, which avoids skewed join keys."""
    block_words = blocks.select(
        "block", F.posexplode("words").alias("slot", "word")
    ).join(vocabulary, "word")
    agg_exprs = (F.collect_list(name).alias(name) for name in ("slot", "id", "count"))
    block_lookup = (
        block_words.drop("word").repartition("block").groupBy("block").agg(*agg_exprs)
    )
    joined = (
        blocks.withColumn("n_slots", F.size("uses"))
        .drop("words", "uses")
        .join(block_lookup, "block", "left")
    )
    schema = "block long, doc_ids array<long>, learnt array<boolean>, tokens binary, ids binary, counts binary"
    return map_slices(joined, _attach_ids, schema)


def _assign_word_ids(word_counts: DataFrame) -> DataFrame:
    """Assign word ids by descending count, adding each range partition's start offset to its local row indices."""
    # Sorting samples its input first, so materialize the counts to avoid aggregating twice.
    with ScratchSpace() as scratch:
        sorted_words = scratch.store(word_counts).orderBy(
            F.length("word") > 0, F.desc("count"), "word"
        )
        index_columns = {
            "partition": F.spark_partition_id(),
            "place": F.monotonically_increasing_id() % (1 << 33),
        }
        sorted_words = store(sorted_words.withColumns(index_columns))
    rank = F.col("partition_start") + F.col("place")
    word_id = F.when(rank == 0, BOUNDARY).otherwise(rank + UNKNOWN)
    return with_partition_start(sorted_words, F.lit(1)).select(
        "word", word_id.alias("id"), "count"
    )


def _tokenize_block(rows: pa.RecordBatch) -> Columns:
    words = TextBatch.of(pc.ascii_lower(rows["text"])).spaced_words()
    encoded = pa.concat_arrays(
        [pa.array([b""], pa.large_binary()), words.spellings()]
    ).dictionary_encode()
    word_indices = np.insert(
        encoded.indices.to_numpy()[1:], words.offsets[1:], BOUNDARY
    )
    training_mask = np.repeat(
        rows["learnt"].to_numpy(zero_copy_only=False), np.diff(words.offsets) + 1
    )
    counts = np.bincount(word_indices[training_mask], minlength=len(encoded.dictionary))
    doc_ids, training_flags, distinct_words, counts = (
        list_array([0, len(values)], values)
        for values in (rows["doc_id"], rows["learnt"], encoded.dictionary, counts)
    )
    return doc_ids, training_flags, encode_varints(word_indices), distinct_words, counts


def _attach_ids(blocks: pa.RecordBatch) -> Columns:
    offsets = lengths_to_offsets(blocks["n_slots"].to_numpy())
    ids = np.full(offsets[-1], UNKNOWN)
    counts = np.zeros(offsets[-1], np.int64)
    matched_indices = (
        offsets[blocks["slot"].value_parent_indices().to_numpy()]
        + blocks["slot"].flatten().to_numpy()
    )
    ids[matched_indices], counts[matched_indices] = (
        blocks["id"].flatten().to_numpy(),
        blocks["count"].flatten().to_numpy(),
    )
    ids[offsets[:-1]] = BOUNDARY
    passthrough_columns = (
        blocks[name] for name in ("block", "doc_ids", "learnt", "tokens")
    )
    return (
        *passthrough_columns,
        encode_varints(ids, offsets),
        encode_varints(counts, offsets),
    )
