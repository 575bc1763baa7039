"""Windowed joins of two logs on key and event time.

The join window is not halved: a five-minute window extends five minutes in each direction, bounds inclusive. Records
with a null key, value or event time never match. Log partitions and arrival order do not affect matching.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.functions.text import join_values
from echoless.functions.time import MINUTE_MS, floor_to_bucket
from echoless.model import CONTENT, PAIR_POSITION, POSITION, RECORD
from echoless.operators.records import union_with_label
from echoless.operators.skew import find_hot_keys, salted_lookup_join
from echoless.operators.sliding import repartition_by_time_block, cumulative_window
from echoless.settings import get_rows_per_group

DEFAULT_JOIN_WINDOW_MS = 5 * MINUTE_MS
IS_JOINABLE = "rec_key IS NOT NULL AND rec_value IS NOT NULL AND event_ts IS NOT NULL"
SIDES = ("left", "right")

# Maps each record column to its name in a joined pair, after the "left_" or "right_" prefix.
PAIR_COLUMN_NAMES = {
    "partition_no": "partition",
    "offset_no": "offset",
    "producer_id": "producer",
    "seq_no": "seq",
    "rec_value": "value",
    "event_ts": "ts",
}

ValueJoiner = Callable[[Column, Column], Column]


def validate_window(window_ms: int) -> None:
    """Raise ``ValueError`` if the join window is negative."""
    if window_ms < 0:
        raise ValueError(f"the join window must not be negative, but is {window_ms}")


def split_sides(records: DataFrame) -> list[DataFrame]:
    """Split records into left and right DataFrames by the ``side`` column."""
    return [records.filter(F.col("side") == side).drop("side") for side in SIDES]


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate joinable records by key, value and event time, keeping the one with the lowest position."""
    deduplicated = (
        records.filter(IS_JOINABLE)
        .groupBy(*CONTENT)
        .agg(F.min(F.struct(*POSITION)).alias("_first"))
    )
    return deduplicated.select("_first.*", *CONTENT)


def prefix_with_side(records: DataFrame, side: str, key: str = "rec_key") -> DataFrame:
    """Prefix every column except the join key with ``side``, using the names in ``PAIR_COLUMN_NAMES`` where listed."""
    return records.toDF(
        *(
            name if name == key else f"{side}_{PAIR_COLUMN_NAMES.get(name, name)}"
            for name in records.columns
        )
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    before_ms: int,
    after_ms: int,
    sparse_left: bool = False,
) -> DataFrame:
    """Join on ``key`` where ``right_ts`` is between ``left_ts - before_ms`` and ``left_ts + after_ms``.

    Time buckets are part of the join key, so a hot key is spread across many tasks and a record is compared only with
    records close in time. A bucket that is skewed on either side is salted into a grid of tiles, with each pair
    produced in exactly one tile. Detecting skewed buckets costs an extra scan of each side; set ``sparse_left`` to
    skip it when the left side is known to have none.
    """
    bucket_ms = before_ms + after_ms + 1
    first_bucket, last_bucket = (
        floor_to_bucket(f"unix_millis(right_ts) + {shift}", bucket_ms)
        for shift in (-after_ms, before_ms)
    )
    left = left.withColumn("_cell", floor_to_bucket("unix_millis(left_ts)", bucket_ms))
    right = right.withColumn(
        "_cell", F.explode(F.sequence(first_bucket, last_bucket, F.lit(bucket_ms)))
    )
    join_keys = ["_cell", key]

    # A tile's cost is the product of its left and right row counts, so keep both well below the usual group size.
    tile_rows = max(1, get_rows_per_group(left.sparkSession) // 10)
    left_hot_keys = None if sparse_left else find_hot_keys(left, join_keys, tile_rows)
    right_hot_keys = find_hot_keys(right, join_keys, tile_rows)
    left_id_columns = _position_columns(left)
    right_id_columns = _position_columns(right)
    if left_hot_keys:
        left = left_hot_keys.scatter(left, left_id_columns, "_row")
        right = left_hot_keys.replicate(right, "_row")
        join_keys.append("_row")
    if right_hot_keys:
        left = right_hot_keys.replicate(left, "_column")
        right = right_hot_keys.scatter(right, right_id_columns, "_column")
        join_keys.append("_column")

    pairs = left.join(right, join_keys).withColumn(
        "lag_ms", F.expr("unix_millis(right_ts) - unix_millis(left_ts)")
    )
    return pairs.filter(f"lag_ms BETWEEN -{before_ms} AND {after_ms}").drop(
        "_cell", "_row", "_column"
    )


def window_join(
    left: DataFrame,
    right: DataFrame,
    window_ms: int = DEFAULT_JOIN_WINDOW_MS,
    joiner: ValueJoiner = join_values,
) -> DataFrame:
    """Return one row per matching pair, so m left and n right records within the window produce m * n rows.

    Each row has the join key, the value computed by ``joiner``, the later event time, ``lag_ms`` (right minus left)
    and the columns of both sides, such as ``left_offset`` and ``right_value``.
    """
    validate_window(window_ms)
    left, right = (
        prefix_with_side(records.filter(IS_JOINABLE), side)
        for records, side in zip((left, right), SIDES)
    )
    return to_joined_records(
        interval_join(left, right, "rec_key", window_ms, window_ms), joiner
    )


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    window_ms: int = DEFAULT_JOIN_WINDOW_MS,
    joiner: ValueJoiner = join_values,
) -> DataFrame:
    """Like ``window_join``, but return only each left record's nearest match, without generating the other pairs.

    Ties are broken by earlier event time, then by lower position. A right record may be matched many times.
    """
    validate_window(window_ms)
    left, right = (
        prefix_with_side(records.filter(IS_JOINABLE).select(*RECORD), side)
        for records, side in zip((left, right), SIDES)
    )
    left = left.withColumn("_ms", F.unix_millis("left_ts"))
    candidates = right.selectExpr(
        "rec_key",
        "unix_millis(right_ts) AS _ms",
        "struct(right_ts, right_partition, right_offset, right_value) AS _offer",
    )
    timestamps = (
        left.select("rec_key", "_ms")
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy("_ms", "rec_key")
        .agg(
            F.min("_offer").alias("_offer"), F.expr("bool_or(_offer IS NULL) AS _asked")
        )
    )

    def last_candidate(order: Column) -> Column:
        return F.last("_offer", ignorenulls=True).over(
            cumulative_window(["_block", "rec_key"], order)
        )

    nearest_matches = (
        repartition_by_time_block(timestamps, ["rec_key"], window_ms, window_ms)
        .withColumns(
            {
                "_before": last_candidate(F.asc("_ms")),
                "_after": last_candidate(F.desc("_ms")),
            }
        )
        .filter("_home AND _asked")
        .selectExpr(
            "rec_key",
            "_ms",
            "IF(_before IS NULL OR unix_millis(_after.right_ts) - _ms < _ms - unix_millis(_before.right_ts),"
            " _after, _before) AS _best",
        )
        .selectExpr(
            "rec_key", "_ms", "_best.*", "unix_millis(_best.right_ts) - _ms AS lag_ms"
        )
        .filter(f"abs(lag_ms) <= {window_ms}")
    )
    pairs = salted_lookup_join(
        left,
        nearest_matches,
        on=["_ms", "rec_key"],
        identity=["left_partition", "left_offset"],
    )
    return to_joined_records(pairs, joiner).select(*PAIR_POSITION, *CONTENT, "lag_ms")


def filter_by_partner(
    records: DataFrame, window_ms: int, has_partner: bool
) -> DataFrame:
    """Keep the records that have a match on the other side, or those that have none if ``has_partner`` is false.

    ``records`` holds the joinable records of both sides, labelled by ``side``. In a time bucket no wider than the
    window only the other side's min and max event time matter, so each record is checked against at most three
    bucket summaries.
    """
    bucket_ms = window_ms + 1
    bucketed = records.withColumn(
        "_cell", floor_to_bucket("unix_millis(event_ts)", bucket_ms)
    )
    summaries = (
        bucketed.groupBy("_cell", "rec_key", "side")
        .agg(
            F.expr("min(unix_millis(event_ts)) AS _first"),
            F.expr("max(unix_millis(event_ts)) AS _last"),
        )
        .withColumn("side", _opposite_side())
        .withColumn(
            "_cell",
            F.expr(f"explode(array(_cell - {bucket_ms}, _cell, _cell + {bucket_ms}))"),
        )
    )
    return salted_lookup_join(
        bucketed,
        summaries,
        on=["_cell", "rec_key", "side"],
        identity=POSITION,
        how="left_semi" if has_partner else "left_anti",
        condition=f"unix_millis(event_ts) BETWEEN _first - {window_ms} AND _last + {window_ms}",
    ).drop("_cell")


def unmatched_records(
    left: DataFrame, right: DataFrame, window_ms: int = DEFAULT_JOIN_WINDOW_MS
) -> DataFrame:
    """Return the records from either ``side`` that have no match.

    The ``reason`` is "unusable" for a null key, value or event time, "key_absent" if the other side has no joinable
    record with the key, and otherwise "out_of_window".
    """
    validate_window(window_ms)
    combined = union_with_label(
        "side", left=left.select(*RECORD), right=right.select(*RECORD)
    )
    joinable = combined.filter(IS_JOINABLE).drop("rec_value")
    other_side_keys = joinable.select(
        "rec_key",
        _opposite_side().alias("side"),
        F.lit("out_of_window").alias("reason"),
    ).distinct()
    join_keys = ["rec_key", "side"]
    unmatched = filter_by_partner(joinable, window_ms, has_partner=False)
    with_reason = salted_lookup_join(
        unmatched,
        other_side_keys,
        join_keys,
        POSITION,
        "left",
        crowds=find_hot_keys(joinable, join_keys),
    )
    columns = ["side", *POSITION, "rec_key"]
    unusable = combined.filter(f"NOT ({IS_JOINABLE})").select(
        *columns, F.lit("unusable").alias("reason")
    )
    return (
        with_reason.select(*columns, "reason")
        .fillna({"reason": "key_absent"})
        .unionByName(unusable)
    )


def to_joined_records(pairs: DataFrame, joiner: ValueJoiner) -> DataFrame:
    """Add the joined value and the later of the two event times to each pair."""
    value = joiner(F.col("left_value"), F.col("right_value"))
    return pairs.withColumns(
        {"rec_value": value, "event_ts": F.greatest("left_ts", "right_ts")}
    )


def _position_columns(records: DataFrame) -> list[str]:
    """Return the integer and timestamp columns, which distinguish duplicates and are cheap to hash."""
    return [
        name
        for name, dtype in records.dtypes
        if dtype in ("int", "bigint", "timestamp")
    ]


def _opposite_side() -> Column:
    return F.expr("IF(side = 'left', 'right', 'left')")
