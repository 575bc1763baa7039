"""Column expressions and DataFrame helpers shared across operators. All of them run in the JVM."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoless.llm.arrays import lengths_to_offsets


def to_valid_text(column: str | Column = "text") -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def select_document_columns(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid name collisions with an operator's columns."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        to_valid_text().alias("text"),
        *extra_cols
    )


def text_digest(column: str | Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 digest, for use as a join key."""
    return F.unhex(F.substring(F.sha2(column, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element inside an array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def top_n_per_key(
    df: DataFrame, key: str, order_by: Column | None = None, count: int = 1
) -> DataFrame:
    """Return the top ``count`` rows per key. Tasks apply the limit before the shuffle, so hot keys cause no skew."""
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(key if order_by is None else order_by)
    )
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= count)
        .drop("_place")
    )


def with_partition_start(df: DataFrame, size: Column) -> DataFrame:
    """Add ``partition_start``, the total ``size`` of all rows with a lower ``partition``.

    ``partition`` must be the partition ID of the task that wrote the row, so only one total per task is collected
    and broadcast. ``df`` is scanned twice.
    """
    totals = (
        df.groupBy("partition")
        .agg(F.sum(size).alias("size"))
        .toArrow()
        .sort_by("partition")
    )
    starts = pa.table(
        {
            "partition": totals["partition"],
            "partition_start": lengths_to_offsets(totals["size"].to_numpy())[:-1],
        }
    )
    return df.join(
        F.broadcast(df.sparkSession.createDataFrame(starts.combine_chunks())),
        "partition",
    )
