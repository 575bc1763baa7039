"""Encoding, partitioning and formatting of record keys and values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format templates for joined values and printed records.
JOINED_VALUE_FORMAT = "left=%s, right=%s"
RECORD_LINE_FORMAT = "%s: {partition=%s, offset=%s, value=%s, key=%s}"


def encode_text(column: str) -> Column:
    """Encode a string column as UTF-8 bytes."""
    return F.col(column).cast("binary")


def decode_text(column: str) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD instead of failing the job."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def is_invalid_utf8(column: str) -> Column:
    """Return whether the value is non-null and not valid UTF-8."""
    return F.col(column).isNotNull() & ~F.is_valid_utf8(F.col(column).cast("string"))


def partition_for_key(key_col: str, num_partitions: int, fallback: Column) -> Column:
    """Assign a partition from the CRC-32 of the key's bytes, or from the integer ``fallback`` if the key is null."""
    return F.pmod(
        F.coalesce(F.crc32(encode_text(key_col)), fallback), F.lit(num_partitions)
    ).cast("int")


def join_values(left: Column, right: Column) -> Column:
    """Format the left and right values as the value of a joined record."""
    return _format_template(JOINED_VALUE_FORMAT, left, right)


def format_record_line() -> Column:
    """Format a record as a human-readable line with its partition, offset, value and key."""
    return _format_template(
        RECORD_LINE_FORMAT,
        *map(F.col, ("offset_no", "partition_no", "offset_no", "rec_value", "rec_key"))
    )


def _format_template(template: str, *values: Column) -> Column:
    """Format values like ``format_string``, without reparsing the template for every row."""
    prefix, *literals = template.split("%s")
    parts = [F.lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [F.coalesce(value.cast("string"), F.lit("null")), F.lit(literal)]
    return F.concat(*parts)
