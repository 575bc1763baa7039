"""Helpers for building test tables and comparing results. All timestamps are epoch milliseconds in Python."""

from collections import Counter, namedtuple
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from echoless.model import RECORD_SCHEMA
from echoless.sources.tables import SCHEMAS, ParquetSource

Record = namedtuple(
    "Record", "partition_no offset_no rec_key rec_value event_ts arrived_ts"
)

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(rows, schema=RECORD_SCHEMA):
    columns = {}
    for index, field in enumerate(schema.split(", ")):
        name, data_type = field.split()
        values = [row[index] for row in rows]
        if data_type.startswith("timestamp"):
            values = [None if ms is None else round(ms * 1000) for ms in values]
        columns[name] = pa.array(values, ARROW_TYPES[data_type])
    return pa.table(columns)


def create_df(spark, rows, schema=RECORD_SCHEMA):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def make_records(*events, key="k", partition=0, first_offset=0):
    """Build records for one partition from (value, event time) pairs, with arrival times 1 ms apart."""
    events_with_offsets = enumerate(events, first_offset)
    return [
        Record(partition, offset, key, value, event_ts, offset)
        for offset, (value, event_ts) in events_with_offsets
    ]


class FileStreamFeed:
    """A streaming source that tests feed by adding Parquet files."""

    def __init__(self, spark, path, schema=RECORD_SCHEMA):
        path.mkdir()
        self.path = path
        self.schema = schema
        self.stream = ParquetSource(spark, str(path), schema).stream

    def add(self, rows):
        pq.write_table(create_arrow_table(rows, self.schema), self.path / "_unfinished")
        (self.path / "_unfinished").rename(
            self.path / f"{len(list(self.path.iterdir()))}.parquet"
        )


def collect_rows(table):
    """Collect the rows of a DataFrame or Arrow table as named tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = []
    for column in table.columns:
        if pa.types.is_timestamp(column.type):
            micros = column.cast(pa.int64()).to_pylist()
            columns.append(
                [
                    us if us is None else us / 1000 if us % 1000 else us // 1000
                    for us in micros
                ]
            )
        else:
            columns.append(column.to_pylist())
    row_type = namedtuple("Row", table.column_names, rename=True)
    return [row_type(*values) for values in zip(*columns)]


def to_multiset(table):
    """Return the rows as a multiset, with floating-point values rounded to ten significant digits."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    return Counter(
        tuple(
            float(f"{value:.10g}") if is_float and value else value
            for value, is_float in zip(row, float_mask)
        )
        for row in collect_rows(table)
    )


def read_stored_rows(data_dir, table_name):
    """Read a Parquet table's rows, with columns in the order of its declared schema."""
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(", ")]
    return collect_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=columns)
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def column_types(table):
    """Return (name, type) pairs, reducing each timestamp type to whether it is timezone-naive."""
    return [
        (f.name, f.type.tz is None if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]


@contextmanager
def setting(spark, conf_key, value):
    previous = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, str(value))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous)


@contextmanager
def unreadable(files):
    """Temporarily corrupt files so that a test fails if it reads them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"not parquet")
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
