"""Pack documents into training sequences: concatenate all token ids and split them into fixed-length chunks."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    binary_array,
    binary_values,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from echoless.llm.columns import select_document_columns, with_partition_start
from echoless.llm.scratch import store
from echoless.llm.tasks import Columns, map_partitions, map_slices
from echoless.llm.tokenization import (
    TOKENIZER_SLICE_BYTES,
    load_encoder,
    broadcast_tokenizer,
)

_ENCODED_SCHEMA = (
    "partition int, position long, doc_id long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer: str | Path,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Split tokenized documents at sequence boundaries and return one row per piece.

    Each piece has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit integers. Sequences are
    numbered from 0, and all but the last are full.

    The first pass tokenizes each partition and computes local offsets. The second adds the token totals of the
    preceding partitions. No text or token id is shuffled, and documents keep their input partition order.

    Each document ends with ``end_id``, so a null or empty text yields only that id. Long texts span multiple
    sequences. Rows with a null or duplicate ``doc_id`` are packed like any other, extra columns are ignored, and an
    empty input returns no rows.
    """
    if sequence_length < 1:
        raise ValueError(f"sequence_length must be at least 1, not {sequence_length}")
    encode = partial(
        _encode_partition,
        broadcast_tokenizer(documents.sparkSession, tokenizer),
        end_id,
    )
    encoded = store(
        map_partitions(
            select_document_columns(documents),
            encode,
            _ENCODED_SCHEMA,
            TOKENIZER_SLICE_BYTES,
        )
    )
    return map_slices(
        with_partition_start(encoded, F.col("doc_tokens")),
        partial(_split_at_sequence_boundaries, sequence_length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Group ``pack_documents`` output by ``sequence_id`` into ``n_tokens``, padded ``ids`` and ``boundaries``."""
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, 4 * sequence_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_partition(
    tokenizer: Broadcast[str], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    position = 0
    for batch in batches:
        ids, offsets = load_encoder(tokenizer.value, end_id).encode(batch["text"])
        partition_ids = np.full(len(batch), TaskContext.get().partitionId())
        yield partition_ids, position + offsets[:-1], batch["doc_id"], np.diff(
            offsets
        ), binary_array(offsets, ids)
        position += len(ids)


def _split_at_sequence_boundaries(
    sequence_length: int, rows: pa.RecordBatch
) -> Columns:
    doc_lengths = rows["doc_tokens"].to_numpy()
    doc_starts = rows["partition_start"].to_numpy() + rows["position"].to_numpy()
    first_sequence_ids = doc_starts // sequence_length
    piece_counts = (
        (doc_starts + doc_lengths - 1) // sequence_length - first_sequence_ids + 1
    )
    doc_indices = offsets_to_row_indices(lengths_to_offsets(piece_counts))
    sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
    piece_starts = np.maximum(sequence_ids * sequence_length, doc_starts[doc_indices])
    piece_lengths = (
        np.minimum(
            (sequence_ids + 1) * sequence_length,
            (doc_starts + doc_lengths)[doc_indices],
        )
        - piece_starts
    )

    data, _ = binary_values(rows["ids"])
    ids = data.view(f"<u{len(data) // doc_lengths.sum()}").astype("<u4")
    return (
        rows["doc_id"].take(doc_indices),
        piece_starts - doc_starts[doc_indices],
        piece_lengths,
        doc_lengths[doc_indices],
        sequence_ids,
        piece_starts % sequence_length,
        binary_array(lengths_to_offsets(piece_lengths), ids),
    )
