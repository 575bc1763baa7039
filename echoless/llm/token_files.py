"""Binary storage for a tokenized corpus: a flat token id array with Elias-Fano encoded document boundaries.

A folder contains the token files and a Parquet ``manifest`` that defines their order. Each file has four sections:

1. a header with the bytes per token id (2 or 4), the number of null ``doc_id`` values, and the minimum ``doc_id``;
2. the start offset of each document and the end offset of the last one, Elias-Fano encoded;
3. each ``doc_id`` minus the minimum, Elias-Fano encoded;
4. the token ids.

For documents of a thousand tokens, a boundary takes about 12 bits, compared with 64 in a plain offset array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.llm.arrays import binary_array, changes, lengths_to_offsets, run_offsets
from echoless.llm.columns import select_document_columns, with_partition_start
from echoless.llm.elias_fano import EliasFano
from echoless.llm.files import mmap_sections, write_sections
from echoless.llm.scratch import ScratchSpace
from echoless.llm.tasks import Columns, map_partitions
from echoless.llm.tokenization import (
    TOKENIZER_SLICE_BYTES,
    load_encoder,
    broadcast_tokenizer,
)
from echoless.sources.folders import Folder, Location, resolve_work_folder

MAGIC = b"TOKENS01"
TOKENS_PER_READ = 1 << 20

_MANIFEST_SCHEMA = "partition int, position long, file string, n_documents long, n_tokens long, first_doc_id long, last_doc_id long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    documents: DataFrame,
    path: Location | None,
    tokenizer_path: str | Path,
    end_id: int,
    tokens_per_file: int = 1 << 23,
) -> TokenFiles:
    """Tokenize each document, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``path`` is a folder on a shared file system that does not already contain a corpus, or None for a scratch folder.
    Documents are range-partitioned by ``doc_id`` in a single shuffle. A task rolls over to a new file once it has
    ``tokens_per_file`` ids, and the manifest is published only after all files are complete.

    A null or empty text is written as just ``end_id``, and a document is never split across files. Null ``doc_id``
    values sort first. Rows with the same ``doc_id`` are all written, ordered by a hash of their text. Extra columns
    are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    folder = resolve_work_folder(spark, path)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    folder.make()
    # The row id only distinguishes identical rows, so that a large group of duplicates can be split across tasks.
    df = select_document_columns(
        documents,
        F.xxhash64("text").alias("tie"),
        F.monotonically_increasing_id().alias("row"),
    )
    df = df.repartitionByRange("doc_id", "tie", "row").sortWithinPartitions(
        "doc_id", "tie"
    )
    write_fn = partial(
        _write_partition,
        folder.uri(),
        broadcast_tokenizer(spark, tokenizer_path),
        end_id,
        tokens_per_file,
    )
    with ScratchSpace() as scratch:
        file_stats = scratch.store(
            map_partitions(
                df.select("doc_id", "text"),
                write_fn,
                _MANIFEST_SCHEMA,
                TOKENIZER_SLICE_BYTES,
            )
        )
        file_offsets = with_partition_start(file_stats, F.col("n_tokens"))
        manifest = file_offsets.withColumn(
            "start", F.col("partition_start") + F.col("position")
        )
        (folder / "manifest").publish(
            manifest.drop("partition", "partition_start", "position")
        )
    return TokenFiles(spark, folder.path)


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder of token files."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return ``n_documents``, ``n_tokens``, ``first_doc_id``, ``last_doc_id`` and ``start`` for each ``file``."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def read(self) -> DataFrame:
        """Read documents as ``doc_id``, ``start`` (corpus offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""
        files = self.manifest().select("file", "start")
        folder = Folder(self.spark, self.path).uri()
        return map_partitions(
            files.repartition(max(1, files.count())),
            partial(_read_files, folder),
            _DOCUMENTS_SCHEMA,
        )

    def open(self, file_name: str) -> TokenFile:
        """Open a file listed in the manifest for random access."""
        return TokenFile(f"{Folder(self.spark, self.path).uri()}/{file_name}")


class TokenFile:
    """A memory-mapped token file. ``file[i]`` returns the token ids of document ``i`` using two Elias-Fano selects."""

    def __init__(self, uri: str) -> None:
        header, boundaries, doc_ids, token_ids = mmap_sections(uri, MAGIC)
        bytes_per_id, self._without_id, self._least_id = header.view("<i8").tolist()
        self.boundaries = EliasFano(boundaries)
        self._doc_ids = EliasFano(doc_ids)
        self.ids = token_ids.view(f"<u{bytes_per_id}")

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        start, end = self.boundaries[range(len(self))[index] + np.arange(2)]
        return self.ids[start:end]

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each of the given positions in ``ids``."""
        return self.boundaries.successor(positions + 1)[0] - 1

    def doc_ids(self) -> pa.Array:
        """Return the ``doc_id`` of each document."""
        non_null_ids = self._doc_ids[np.arange(len(self._doc_ids))] + self._least_id
        return pa.concat_arrays(
            [pa.nulls(self._without_id, pa.int64()), pa.array(non_null_ids)]
        )


def _write_partition(
    folder: str,
    tokenizer: Broadcast[str],
    end_id: int,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    encoded = (
        (batch["doc_id"], *load_encoder(tokenizer.value, end_id).encode(batch["text"]))
        for batch in batches
    )
    token_offset = 0
    for chunks in _group_into_files(encoded, tokens_per_file):
        doc_ids, token_ids, lengths = zip(*chunks)
        doc_ids = pa.concat_arrays(doc_ids)
        token_ids = np.concatenate(token_ids)
        non_null_ids = doc_ids.drop_null().to_numpy()
        min_doc_id = non_null_ids[0] if len(non_null_ids) else 0
        header = np.array([token_ids.itemsize, doc_ids.null_count, min_doc_id], "<i8")
        boundaries = EliasFano.encode(lengths_to_offsets(np.concatenate(lengths)))
        file_name = write_sections(
            folder,
            MAGIC,
            [
                header,
                boundaries.words,
                EliasFano.encode(non_null_ids - min_doc_id).words,
                token_ids,
            ],
        )
        partition_id = TaskContext.get().partitionId()
        yield [partition_id], [token_offset], [file_name], [len(doc_ids)], [
            len(token_ids)
        ], doc_ids[:1], doc_ids[-1:]
        token_offset += len(token_ids)


def _group_into_files(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], tokens_per_file: int
) -> Iterator[list]:
    chunks, n_tokens = [], 0
    for doc_ids, token_ids, offsets in encoded:
        # Copy the document ids so that their source batch, including its texts, can be freed.
        chunks.append((pa.concat_arrays([doc_ids]), token_ids, np.diff(offsets)))
        n_tokens += len(token_ids)
        if n_tokens >= tokens_per_file:
            yield chunks
            chunks, n_tokens = [], 0
    if chunks:
        yield chunks


def _read_files(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        file = TokenFile(f"{folder}/{entry['file']}")
        doc_ids = file.doc_ids()
        boundaries = file.boundaries[np.arange(len(file) + 1)]
        for start, end in pairwise(
            run_offsets(changes(boundaries[:-1] // TOKENS_PER_READ))
        ):
            offsets = boundaries[start : end + 1]
            token_ids = binary_array(
                offsets - offsets[0], file.ids[offsets[0] : offsets[-1]].astype("<u4")
            )
            yield doc_ids[start:end], entry["start"] + offsets[:-1], np.diff(
                offsets
            ), token_ids
