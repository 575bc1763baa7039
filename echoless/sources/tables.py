"""Parquet source tables and their declared schemas."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from echoless.model import RECORD_SCHEMA

# A file stream skips files much older than the newest one, but a file may be written long before it becomes visible.
MAX_FILE_AGE = "36500d"

SCHEMAS = {
    "input_log": RECORD_SCHEMA,
    "json_log": RECORD_SCHEMA,
    "left_log": RECORD_SCHEMA,
    "right_log": RECORD_SCHEMA,
    "wire_records": (
        "topic string, partition_no int, offset_no bigint, key_bytes binary, value_bytes binary, event_ms bigint"
    ),
    "console_lines": "file_id bigint, line_no bigint, line_text string, keyed boolean, read_ts timestamp",
    "producer_sends": (
        "producer_id bigint, seq_no bigint, txn_id bigint, topic string, rec_key string, rec_value string, "
        "event_ts timestamp"
    ),
    "txn_calls": "txn_id bigint, call_name string, call_ts timestamp",
    "seen_changelog": "event_id string, partition_no int, seen_ts timestamp",
    "group_commits": "commit_no bigint, group_name string, partition_no int, next_offset bigint, commit_ts timestamp",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or folder with a declared schema, supporting batch and streaming reads."""

    spark: SparkSession
    path: str
    schema: str = RECORD_SCHEMA

    def read(self) -> DataFrame:
        """Read all rows. Raise if a required column is missing, since Spark would silently fill it with nulls."""
        source_cols = self.spark.read.parquet(self.path).columns
        missing_cols = [
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in source_cols
        ]
        if missing_cols:
            raise ValueError(
                f"{self.path} lacks the required columns {', '.join(missing_cols)}"
            )
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_new(self, processed_files: Collection[str]) -> tuple[DataFrame, list[str]]:
        """Read the files not in ``processed_files`` and return their rows and URIs."""
        df = self.read()
        new_files = [file for file in df.inputFiles() if file not in processed_files]
        if processed_files:
            df = self.spark.read.schema(self.schema).parquet(
                *(escape_glob(unquote(file)) for file in new_files)
            )
        return df, new_files

    def stream(self) -> DataFrame:
        """Stream rows from the existing files, then from new files as they arrive."""
        # A file stream only accepts a single file if its path is a glob pattern.
        parent, slash, name = escape_glob(self.path.rstrip("/")).rpartition("/")
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
        )
        return reader.parquet(f"{parent}{slash}{{{name}}}")


def table_source(spark: SparkSession, folder: str, name: str) -> ParquetSource:
    """Return the source for table ``name``, stored at ``<folder>/<name>.parquet``."""
    return ParquetSource(
        spark, f"{str(folder).rstrip('/')}/{name}.parquet", SCHEMAS[name]
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return table_source(spark, folder, name).read()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?,])", r"\\\1", path)
