"""Row-level transformations: decoding, validation, line parsing, and id and key extraction."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.functions.json import decode_string_member, with_json_members
from echoless.functions.text import decode_text, is_invalid_utf8
from echoless.functions.time import parse_producer_timestamp
from echoless.model import LINE_ID, POSITION, SOURCE_POSITION

WIRE_POSITION = ("topic", *POSITION)


@dataclass(frozen=True)
class JsonMember:
    """A top-level string member of a record's JSON value; null if the value is not an object or has no such string."""

    name: str


# The source of an id or key: a column name, a column expression, or a member of the record's JSON value.
Extractor = str | Column | JsonMember


def decode_records(raw_records: DataFrame) -> DataFrame:
    """Decode ``key_bytes`` and ``value_bytes`` to text and ``event_ms`` to a timestamp, without failing on bad data."""
    return raw_records.select(
        *WIRE_POSITION,
        decode_text("key_bytes").alias("rec_key"),
        decode_text("value_bytes").alias("rec_value"),
        parse_producer_timestamp("event_ms").alias("event_ts"),
    )


def with_wire_status(raw_records: DataFrame) -> DataFrame:
    """Add the first ``status`` that applies to a raw record: "bad_key", "bad_value", "bad_time" or "ok"."""
    status = (
        F.when(is_invalid_utf8("key_bytes"), "bad_key")
        .when(is_invalid_utf8("value_bytes"), "bad_value")
        .when(parse_producer_timestamp("event_ms").isNull(), "bad_time")
        .otherwise("ok")
    )
    return raw_records.withColumn("status", status)


def parse_lines(lines: DataFrame, separator: str = ":") -> DataFrame:
    """Parse text lines into records, using the read time as the event time.

    A keyed line is split at the first ``separator``, without trimming, and is ``rejected`` if it has none. Any other
    line becomes a value with a null key. ``line_text`` is preserved.
    """
    if not separator:
        raise ValueError("the separator must not be empty")
    parts = F.split("line_text", re.escape(separator), 2)
    is_rejected = F.col("keyed") & ~F.col("line_text").contains(separator)
    return lines.select(
        *LINE_ID,
        F.when(F.col("keyed") & ~is_rejected, F.get(parts, 0)).alias("rec_key"),
        F.when(F.col("keyed"), F.get(parts, 1))
        .otherwise(F.col("line_text"))
        .alias("rec_value"),
        F.col("read_ts").alias("event_ts"),
        is_rejected.alias("rejected"),
        "line_text",
    )


def with_string_members(records: DataFrame, *names: str) -> DataFrame:
    """Add a column for each named top-level string member of the records' JSON values."""
    columns = {
        name: decode_string_member(F.col("members")[index])
        for index, name in enumerate(names)
    }
    return (
        with_json_members(records, "rec_value", names)
        .withColumns(columns)
        .drop("members")
    )


def with_extracted_column(
    records: DataFrame, name: str, extractor: Extractor
) -> DataFrame:
    """Add or replace the column ``name`` with the value selected by ``extractor``."""
    if isinstance(extractor, JsonMember):
        parsed = with_json_members(records, "rec_value", [extractor.name])
        return parsed.withColumn(name, decode_string_member(F.col("members")[0])).drop(
            "members"
        )
    return records.withColumn(
        name, F.col(extractor) if isinstance(extractor, str) else extractor
    )


def with_event_id(records: DataFrame, member: str = "event_id") -> DataFrame:
    """Extract ``event_id`` from each JSON value and add a ``status``: "no_value", "malformed", "no_id" or "ok"."""
    status = (
        F.when(F.col("rec_value").isNull(), "no_value")
        .when(F.col("members").isNull(), "malformed")
        .when(F.col("event_id").isNull(), "no_id")
        .otherwise("ok")
    )
    parsed = with_json_members(records, "rec_value", [member]).withColumn(
        "event_id", decode_string_member(F.col("members")[0])
    )
    return parsed.withColumn("status", status).drop("members")


def select_key(records: DataFrame, key: Extractor = "rec_value") -> DataFrame:
    """Replace each record's key with a column, an expression or a member of its JSON value."""
    return with_extracted_column(records, "rec_key", key)


def rename_to_source_position(records: DataFrame) -> DataFrame:
    """Rename the position columns to ``source_partition`` and ``source_offset`` before a new position is assigned."""
    return records.withColumnsRenamed(dict(zip(POSITION, SOURCE_POSITION)))


def union_with_label(label: str, /, **tables: DataFrame) -> DataFrame:
    """Union tables by column name, recording each row's source table in the column ``label``."""
    result, *remaining = (
        df.withColumn(label, F.lit(name)) for name, df in tables.items()
    )
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result
