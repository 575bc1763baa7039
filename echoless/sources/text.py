"""Read and write text files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.functions.text import format_record_line
from echoless.model import POSITION
from echoless.operators.running import with_running_aggregates
from echoless.sources.folders import Location, materialize
from echoless.sources.tables import MAX_FILE_AGE


def read_text_lines(
    spark: SparkSession, path: Location, keyed: bool = True
) -> DataFrame:
    """Read the lines of a folder of text files into the schema expected by ``parse_lines``.

    ``file_id`` is a hash of the file's path and ``read_ts`` is its modification time. Large files are read and
    numbered in parallel.
    """
    return number_lines(
        _with_file_metadata(spark.read.text(str(path))), keyed, materialize
    )


@dataclass(frozen=True)
class TextSource:
    """Streams lines from a folder of text files, to be numbered by ``number_lines``. Files must appear atomically."""

    spark: SparkSession
    path: Location

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
        )
        return _with_file_metadata(reader.text(str(self.path)))


def number_lines(
    lines_df: DataFrame, keyed: bool, materialize_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign each line its ``line_no`` within its file. ``lines_df`` must still be in scan order."""
    # IDs increase within a file split but can differ between scans, so materialize them.
    lines_df = materialize_fn(
        lines_df.withColumn("id_in_split", F.monotonically_increasing_id())
    )
    numbered_df = with_running_aggregates(
        lines_df,
        ["file_id"],
        ["split_start", "id_in_split"],
        n_before=("sum", F.lit(1)),
    )
    return numbered_df.selectExpr(
        "file_id",
        "n_before + 1 AS line_no",
        "line_text",
        f"{keyed} AS keyed",
        "read_ts",
    )


def format_as_lines(records: DataFrame) -> DataFrame:
    """Return each record's position and a human-readable ``line`` with its position, value and key."""
    return records.select(*POSITION, format_record_line().alias("line"))


def export_lines(records: DataFrame, path: Location) -> None:
    """Write records as human-readable lines to a new folder of text files."""
    format_as_lines(records).select("line").write.text(str(path))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_block_start AS split_start",
        "make_valid_utf8(value) AS line_text",
        "_metadata.file_modification_time AS read_ts",
    )
