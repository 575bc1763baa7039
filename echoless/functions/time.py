"""Time arithmetic in integer epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
END_OF_YEAR_9999_MS = 253_402_300_799_999


def to_epoch_ms(df: DataFrame, column: str) -> Column:
    """Convert a time column to epoch milliseconds, treating TIMESTAMP_NTZ as UTC and integers as milliseconds."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        return F.unix_millis(column)
    if isinstance(data_type, TimestampNTZType):
        since_epoch = F.col(column) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return F.floor(since_epoch.cast("decimal(20, 6)") * SECOND_MS).cast("bigint")
    if isinstance(data_type, IntegralType):
        return F.col(column).cast("bigint")
    raise TypeError(
        f"{column} must be a timestamp or an integer, not {data_type.simpleString()}"
    )


def time_literal(df: DataFrame, column: str, epoch_ms: int) -> Column:
    """Convert epoch milliseconds to a literal of the time column's type to allow predicate pushdown."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampNTZType):
        return F.expr(
            f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MILLISECOND * {epoch_ms}"
        )
    return (
        F.timestamp_millis(F.lit(epoch_ms))
        if isinstance(data_type, TimestampType)
        else F.lit(epoch_ms)
    )


def floor_to_bucket(expr: str, width: int | str) -> Column:
    """Round the SQL expression ``expr``, which may be negative, down to a multiple of ``width``."""
    return F.expr(f"({expr}) - pmod({expr}, {width})")


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_millis(column) / DAY_MS).cast("int"))


def utc_hour(column: str) -> Column:
    """Truncate a timestamp column to the UTC hour."""
    return F.timestamp_millis(floor_to_bucket(f"unix_millis({column})", HOUR_MS))


def parse_producer_timestamp(column: str) -> Column:
    """Convert a producer's epoch milliseconds to a timestamp, or null if negative or past the year 9999."""
    return F.timestamp_millis(
        F.when(F.col(column).between(0, END_OF_YEAR_9999_MS), F.col(column))
    )
