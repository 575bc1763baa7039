"""Helpers for running NumPy code in Spark tasks, on Arrow batch slices sized independently of the session config."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import echoless
from echoless.llm.arrays import changes, lengths_to_offsets, run_offsets
from echoless.sources.folders import create_scratch_folder

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 512

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of slices. It must yield lists of columns in ``schema`` order.

    Slices are never empty. Each holds about ``slice_bytes`` of string and binary data, plus at most one longer row.
    """
    ship_package(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice
            for batch in batches
            for batch_slice in _iter_slices(batch, slice_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of rows. It may return any number of rows."""
    return map_partitions(df, lambda slices: map(func, slices), schema, slice_bytes)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by the integer ``key`` and map each group to any number of rows. The caller must bound the group size."""

    def process_groups(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group_slices in iter_groups(slices, key):
            yield func(pa.Table.from_batches(list(group_slices)))

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_groups, schema
    )


def iter_groups(
    slices: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each value of the integer column ``key`` with an iterator of its slices. Input must be sorted by key."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in slices:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(changes(keys))):
                yield int(keys[start]), batch.slice(start, end - start)

    for value, group in groupby(split_by_key(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def column_function(
    func: Callable[..., Columns], schema: str, *columns: Column
) -> Column:
    """Apply ``func`` to slices of ``columns`` as an Arrow UDF returning a struct. Other columns stay in the JVM."""
    ship_package(SparkSession.active().sparkContext)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def run(*arrays: pa.Array) -> pa.Array:
        slices = _iter_slices(
            pa.record_batch(list(arrays), list(map(str, range(len(arrays))))),
            SLICE_BYTES,
        )
        return pa.concat_batches(
            [_to_record_batch(func(*batch.columns), arrow_schema) for batch in slices]
        ).to_struct_array()

    # The UDF is deterministic, but marking it nondeterministic stops Catalyst from re-evaluating it for a filter.
    return F.arrow_udf(run, return_type).asNondeterministic()(*columns)


@cache
def ship_package(sc: SparkContext) -> None:
    """Distribute this package to the executors once per SparkContext, so they do not need it installed."""
    root = Path(echoless.__file__).parent
    if not root.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in root.rglob("*.py"):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    folder = create_scratch_folder(SparkSession.active(), "code")
    folder.write_file("echoless-code.zip", buffer.getvalue())
    sc.addPyFile(str(folder / "echoless-code.zip"))


def _iter_slices(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(len(batch), ROW_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(row_sizes)
    n_slices = max(1, -(-offsets[-1] // slice_bytes))
    for start, end in pairwise(
        run_offsets(changes(offsets[:-1] * n_slices // max(1, offsets[-1])))
    ):
        yield batch.slice(start, end - start)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def convert(
        column: Sequence | np.ndarray | pa.Array, data_type: pa.DataType
    ) -> pa.Array:
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    return pa.record_batch(
        [convert(*pair) for pair in zip(columns, arrow_schema.types, strict=True)],
        schema=arrow_schema,
    )
