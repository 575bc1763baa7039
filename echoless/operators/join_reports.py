"""Diagnostic reports for a window join. Pairs are counted with sliding sums and never generated, so the reports stay
cheap even when the join output would explode.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.functions.time import HOUR_MS, SECOND_MS, floor_to_bucket
from echoless.model import POSITION, RECORD
from echoless.operators.join import DEFAULT_JOIN_WINDOW_MS, IS_JOINABLE, validate_window
from echoless.operators.records import union_with_label
from echoless.operators.skew import salted_lookup_join
from echoless.operators.sliding import (
    repartition_by_time_block,
    sum_within_blocks,
    with_sliding_sums,
)

_NEARBY_COUNT_COLUMNS = {"left_nearby": "n_left", "right_nearby": "n_right"}


def fanout_by_key(
    left: DataFrame, right: DataFrame, window_ms: int = DEFAULT_JOIN_WINDOW_MS
) -> DataFrame:
    """Return each key's joinable record count per side, pair count and maximum number of matches for one record."""
    validate_window(window_ms)
    counts = with_sliding_sums(
        _count_by_timestamp(_union_joinable_records(left, right)),
        ["rec_key"],
        window_ms,
        window_ms,
        _NEARBY_COUNT_COLUMNS,
    )
    return counts.groupBy("rec_key").agg(
        F.expr("sum(n_left) AS n_left"),
        F.expr("sum(n_right) AS n_right"),
        F.expr("sum(n_left * right_nearby) AS n_pairs"),
        F.expr(
            "max(greatest(IF(n_left > 0, right_nearby, 0), IF(n_right > 0, left_nearby, 0))) AS max_partners"
        ),
    )


def sweep_join_windows(
    left: DataFrame, right: DataFrame, window_seconds: Sequence[int]
) -> DataFrame:
    """For each window size, count the pairs and the matched and unmatched joinable records on each side.

    All window sizes share a single shuffle, partitioned for the largest window.
    """
    windows = sorted(set(window_seconds))
    validate_window(windows[0])
    max_window_ms = windows[-1] * SECOND_MS
    counts = repartition_by_time_block(
        _count_by_timestamp(_union_joinable_records(left, right)),
        ["rec_key"],
        max_window_ms,
        max_window_ms,
    )
    report_rows = []
    for seconds in windows:
        nearby_columns = {
            f"{name}_{seconds}": weight
            for name, weight in _NEARBY_COUNT_COLUMNS.items()
        }
        counts = sum_within_blocks(
            counts,
            ["rec_key"],
            seconds * SECOND_MS,
            seconds * SECOND_MS,
            nearby_columns,
        )
        left_nearby, right_nearby = nearby_columns
        metrics = {
            "n_pairs": f"n_left * {right_nearby}",
            "matched_left": f"IF({right_nearby} > 0, n_left, 0)",
            "matched_right": f"IF({left_nearby} > 0, n_right, 0)",
            "unmatched_left": f"IF({right_nearby} = 0, n_left, 0)",
            "unmatched_right": f"IF({left_nearby} = 0, n_right, 0)",
        }
        totals = (
            F.expr(f"coalesce(sum({metric_sql}), 0) AS {name}")
            for name, metric_sql in metrics.items()
        )
        report_rows.append(F.struct(F.lit(seconds).alias("window_seconds"), *totals))
    return (
        counts.filter("_home")
        .agg(F.array(*report_rows).alias("report"))
        .select(F.inline("report"))
    )


def hourly_match_rate(
    left: DataFrame, right: DataFrame, window_ms: int = DEFAULT_JOIN_WINDOW_MS
) -> DataFrame:
    """Return the match rate, pair count and mean lag for each UTC hour of left event time."""
    validate_window(window_ms)
    weights = {"right_nearby": "n_right", "right_time_sum": "n_right * (_ms - _block)"}
    counts = with_sliding_sums(
        _count_by_timestamp(_union_joinable_records(left, right)),
        ["rec_key"],
        window_ms,
        window_ms,
        weights,
    )
    lag_sum = (
        "CAST(n_left AS DECIMAL(18)) * (right_time_sum - right_nearby * (_ms - _block))"
    )
    return (
        counts.filter("n_left > 0")
        .groupBy(
            F.timestamp_millis(floor_to_bucket("_ms", HOUR_MS)).alias("hour_start")
        )
        .agg(
            F.expr("sum(n_left) AS n_left"),
            F.expr("sum(IF(right_nearby > 0, n_left, 0)) AS n_matched"),
            F.expr("sum(n_left * right_nearby) AS n_pairs"),
            F.expr(f"CAST(sum({lag_sum}) AS DOUBLE) AS lag_sum"),
        )
        .selectExpr(
            "hour_start",
            "n_left",
            "n_matched",
            "n_matched / n_left AS match_rate",
            "n_pairs",
            "try_divide(lag_sum, n_pairs) AS mean_lag_ms",
        )
    )


def find_cross_partition_keys(
    left: DataFrame, right: DataFrame, window_ms: int = DEFAULT_JOIN_WINDOW_MS
) -> DataFrame:
    """Find keys on both sides that span multiple partitions, and count the pairs a per-partition join would miss."""
    validate_window(window_ms)
    records = _union_joinable_records(left, right)
    cross_partition_keys = (
        records.groupBy("rec_key", "partition_no")
        .agg(
            F.expr("bool_or(side = 'left') AS on_left"),
            F.expr("bool_or(side = 'right') AS on_right"),
        )
        .groupBy("rec_key")
        .agg(
            F.count("*").alias("n_partitions"),
            F.expr("bool_or(on_left) AND bool_or(on_right) AS on_both"),
        )
        .filter("on_both AND n_partitions > 1")
    )
    # Count each record twice: once in its own partition, and once under a null partition for the per-key total.
    exploded = salted_lookup_join(
        records, cross_partition_keys, ["rec_key"], POSITION, "left_semi"
    ).withColumn("partition_no", F.expr("explode(array(partition_no, NULL))"))
    keys = ["rec_key", "partition_no"]
    return (
        with_sliding_sums(
            _count_by_timestamp(exploded, keys),
            keys,
            window_ms,
            window_ms,
            {"right_nearby": "n_right"},
        )
        .groupBy("rec_key")
        .agg(
            F.expr("count(DISTINCT partition_no) AS n_partitions"),
            F.expr(
                "sum(IF(partition_no IS NULL, n_left * right_nearby, 0)) AS n_pairs"
            ),
            F.expr(
                "sum(IF(partition_no IS NULL, 1, -1) * n_left * right_nearby) AS n_split_pairs"
            ),
        )
    )


def _union_joinable_records(left: DataFrame, right: DataFrame) -> DataFrame:
    return union_with_label(
        "side", left=left.select(*RECORD), right=right.select(*RECORD)
    ).filter(IS_JOINABLE)


def _count_by_timestamp(
    records: DataFrame, keys: Sequence[str] = ("rec_key",)
) -> DataFrame:
    return records.groupBy(F.unix_millis("event_ts").alias("_ms"), *keys).agg(
        F.expr("count_if(side = 'left') AS n_left"),
        F.expr("count_if(side = 'right') AS n_right"),
    )
