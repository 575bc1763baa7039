"""Consumer group offsets, lag and rewinds.

Offsets have gaps, so distances are computed by counting records rather than subtracting offsets.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.model import POSITION
from echoless.operators.running import (
    collect_range_bounds,
    with_range_id,
    with_running_aggregates,
)
from echoless.sources.folders import materialize

GROUP_PARTITION = ("group_name", "partition_no")
MAX_BROADCAST_MARKS = 16_384


def current_positions(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if an earlier commit has a higher offset."""
    return commits.groupBy(*GROUP_PARTITION).agg(
        F.max_by("next_offset", "commit_no").alias("next_offset"),
        F.max("commit_no").alias("commit_no"),
    )


def compute_backlog(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Count the records at or after each distinct position (``n_ahead``) and find their earliest arrival time.

    Positions and records are unioned and counted in one running total from the end of each partition. If there are
    few positions, the records between consecutive ones are pre-aggregated into one row to avoid shuffling the log.
    """
    positions = positions.toDF(*POSITION).distinct()
    records = log.selectExpr(*POSITION, "1L AS n", "arrived_ts")
    bounds = collect_range_bounds(positions, POSITION, MAX_BROADCAST_MARKS + 1)
    estimated_rows = None
    if len(bounds) <= MAX_BROADCAST_MARKS:
        estimated_rows = 2 * len(bounds)
        records = (
            with_range_id(records, POSITION, bounds)
            .groupBy("partition_no", "_range")
            .agg(
                F.min("offset_no").alias("offset_no"),
                F.sum("n").alias("n"),
                F.min("arrived_ts").alias("arrived_ts"),
            )
            .drop("_range")
        )
    combined = records.unionByName(positions, allowMissingColumns=True).selectExpr(
        "*", "~offset_no AS from_end", "n IS NULL AS is_mark"
    )
    aggregates = {"n_ahead": ("sum", "n"), "oldest_ts": ("min", "arrived_ts")}
    backlog = with_running_aggregates(
        combined,
        ["partition_no"],
        ["from_end", "is_mark"],
        estimated_rows,
        **aggregates,
    )
    return backlog.filter("is_mark").select(*POSITION, *aggregates)


def lag_by_group(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the committed offset, log end offset and lag in records for each consumer group and partition."""
    offsets = _get_committed_offsets(commits, _get_offset_bounds(log)).withColumn(
        "offset_no", F.coalesce("next_offset", "first_offset")
    )
    return offsets.join(
        compute_backlog(log, offsets.select(*POSITION)), list(POSITION)
    ).selectExpr(
        *GROUP_PARTITION,
        "next_offset",
        "end_offset",
        "n_ahead AS n_waiting",
        "oldest_ts AS oldest_waiting_ts",
    )


def plan_rewind(log: DataFrame, commits: DataFrame, target_time: datetime) -> DataFrame:
    """Plan an offset reset to ``target_time`` for each consumer group and partition.

    The new offset is that of the first record with an event time at or after ``target_time``, or the log end offset
    if there is none. ``n_replayed`` and ``n_skipped`` count the records that the group would reprocess or skip.
    """
    target_offset = F.min(
        F.when(F.col("event_ts") >= F.lit(target_time), F.col("offset_no"))
    ).alias("target_offset")
    resets = _get_committed_offsets(
        commits, _get_offset_bounds(log, target_offset)
    ).selectExpr(
        *GROUP_PARTITION,
        "coalesce(next_offset, first_offset) AS old_offset",
        "coalesce(target_offset, end_offset) AS new_offset",
    )
    return _with_record_count_between(
        log, resets, "new_offset", "old_offset"
    ).selectExpr(
        *resets.columns,
        "greatest(n_between, 0) AS n_replayed",
        "greatest(-n_between, 0) AS n_skipped",
    )


def find_rewinds(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the commits that moved a group's offset backwards, with the number of records redelivered."""
    previous_commit = ("max", F.struct("commit_no", "next_offset"))
    rewinds = (
        with_running_aggregates(
            commits, GROUP_PARTITION, ["commit_no"], previous=previous_commit
        )
        .selectExpr(
            "commit_no",
            *GROUP_PARTITION,
            "previous.next_offset AS from_offset",
            "next_offset AS to_offset",
        )
        .filter("to_offset < from_offset")
    )
    rewind_counts = _with_record_count_between(log, rewinds, "to_offset", "from_offset")
    return rewind_counts.selectExpr(*rewinds.columns, "n_between AS n_redelivered")


def _get_offset_bounds(log: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute and materialize each partition's ``first_offset``, ``end_offset`` and any extra aggregates."""
    offset_bounds = log.groupBy("partition_no").agg(
        F.expr("min(offset_no) AS first_offset"),
        F.expr("max(offset_no) + 1 AS end_offset"),
        *extra_aggregates,
    )
    return materialize(offset_bounds)


def _get_committed_offsets(commits: DataFrame, offset_bounds: DataFrame) -> DataFrame:
    """Return one row per consumer group and partition, with a null ``next_offset`` if nothing was committed."""
    partitions = offset_bounds.select(F.collect_list(F.struct("*"))).scalar()
    group_partitions = (
        commits.select("group_name").distinct().withColumn("partitions", partitions)
    )
    return group_partitions.select("group_name", F.inline("partitions")).join(
        current_positions(commits), list(GROUP_PARTITION), "left"
    )


def _with_record_count_between(
    log: DataFrame, offset_ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Add ``n_between``, the record count in the offset range ``[start_col, end_col)``, negative if it is reversed."""
    endpoints = offset_ranges.select(
        "*", F.expr(f"stack(2, {start_col}, 1, {end_col}, -1) AS (offset_no, sign)")
    )
    return (
        endpoints.join(
            compute_backlog(log, endpoints.select(*POSITION)), list(POSITION)
        )
        .groupBy(*offset_ranges.columns)
        .agg(F.expr("sum(sign * n_ahead) AS n_between"))
    )
