"""Approximate aggregations that use a fixed amount of memory per group.

Sketches are built from 64-bit fingerprints rather than strings. This keeps their size independent of string length
and counts empty strings, which they would otherwise ignore.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoless.functions.time import floor_to_bucket, utc_date
from echoless.model import ARRIVAL_ORDER, POSITION
from echoless.operators.join import SIDES, IS_JOINABLE
from echoless.operators.records import union_with_label
from echoless.operators.rule import DEFAULT_WINDOW_MS, DedupRule

# 2**14 hashes per theta sketch: at most 128 KiB, with a standard error of 0.8%.
THETA_LOG_SIZE = 14
# A KLL sketch of this size has a rank error within 0.02% at 99% confidence, and takes under 500 KiB.
KLL_SIZE = 20_000
# Sketches are merged in two stages so that no single task has to merge a sketch from every input split.
MERGE_SHARDS = 512


def fingerprint(column: str) -> Column:
    """Return a 64-bit hash of a column, preserving nulls."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def build_daily_id_sketches(log: DataFrame) -> DataFrame:
    """Count the non-null values and build a mergeable theta sketch of them for each UTC arrival date."""
    return (
        log.filter("rec_value IS NOT NULL")
        .groupBy(utc_date("arrived_ts").alias("arrival_date"), _shard_id())
        .agg(
            F.count("*").alias("n_records"),
            F.theta_sketch_agg(fingerprint("rec_value"), THETA_LOG_SIZE).alias("ids"),
        )
        .groupBy("arrival_date")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.theta_union_agg("ids", THETA_LOG_SIZE).alias("ids"),
        )
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate distinct id counts from daily sketches, per day and across all days (labelled "all")."""
    return (
        sketches.select(
            F.explode(
                F.array(F.col("arrival_date").cast("string"), F.lit("all"))
            ).alias("day_label"),
            "*",
        )
        .groupBy("day_label")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.theta_sketch_estimate(F.theta_union_agg("ids", THETA_LOG_SIZE)).alias(
                "distinct_ids"
            ),
        )
    )


def estimate_key_overlap(left: DataFrame, right: DataFrame) -> DataFrame:
    """Estimate the distinct key counts of each side's joinable records and their intersection, per UTC arrival date."""
    sketches = (
        F.theta_sketch_agg(
            F.when(F.col("side") == side, fingerprint("rec_key")), THETA_LOG_SIZE
        ).alias(side)
        for side in SIDES
    )
    n_left, n_right = (F.theta_sketch_estimate(side) for side in SIDES)
    n_shared = F.least(
        F.theta_sketch_estimate(F.theta_intersection(*SIDES)), n_left, n_right
    )
    return (
        union_with_label("side", left=left, right=right)
        .filter(IS_JOINABLE)
        .groupBy(utc_date("arrived_ts").alias("arrival_date"), _shard_id())
        .agg(*sketches)
        .groupBy("arrival_date")
        .agg(*(F.theta_union_agg(side, THETA_LOG_SIZE).alias(side) for side in SIDES))
        .select(
            "arrival_date",
            n_left.alias("left_keys"),
            n_right.alias("right_keys"),
            n_shared.alias("shared_keys"),
        )
    )


def find_heavy_hitters(log: DataFrame, min_fraction: float, **fields: str) -> DataFrame:
    """Return the items that make up at least ``min_fraction`` of a field's non-null values.

    ``fields`` maps labels to columns. The first scan finds candidates with a frequent-items sketch whose error is
    under a quarter of ``min_fraction``. The second counts only those candidates exactly, so the counts do not depend
    on sketch merge order.
    """
    top_k = ceil(2 / min_fraction)
    max_tracked = ceil(8 / min_fraction)
    labelled = (
        F.struct(F.lit(label).alias("field_name"), F.col(name).alias("item"))
        for label, name in fields.items()
    )
    items = (
        log.select(F.inline(F.array(*labelled)))
        .filter("item IS NOT NULL")
        .withColumn("print", fingerprint("item"))
    )
    top_k_candidates = (
        items.groupBy("field_name", _shard_id())
        .agg(
            F.expr(f"approx_top_k_accumulate(print, {max_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        .groupBy("field_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("n").alias("n_total"),
        )
        .selectExpr(
            "field_name",
            "n_total",
            f"explode(approx_top_k_estimate(sketch, {top_k}).item) AS print",
        )
    )
    return (
        items.join(F.broadcast(top_k_candidates), ["field_name", "print"])
        .groupBy("field_name", "item", "n_total")
        .agg(F.count("*").alias("est_records"))
        .filter(f"est_records >= CAST('{min_fraction}' AS DECIMAL(16, 15)) * n_total")
        .select("field_name", "item", "est_records", "n_total")
    )


def estimate_delay_quantiles(logs: DataFrame, per_mille: Sequence[int]) -> DataFrame:
    """Estimate quantiles of arrival time minus event time per ``topic``. Each result is an observed delay."""
    ranks = ", ".join(f"{rank / 1000}D" for rank in per_mille)
    delay_expr = "unix_millis(arrived_ts) - unix_millis(event_ts)"
    return (
        logs.filter("event_ts IS NOT NULL")
        .groupBy("topic", _shard_id())
        .agg(
            F.expr(f"kll_sketch_agg_bigint({delay_expr}, {KLL_SIZE}) AS sketch"),
            F.count("*").alias("n"),
        )
        .groupBy("topic")
        .agg(
            F.expr(f"kll_merge_agg_bigint(sketch, {KLL_SIZE}) AS sketch"),
            F.sum("n").alias("n_timed"),
        )
        .withColumn("per_mille", F.lit(list(per_mille)))
        .withColumn(
            "delay_ms",
            F.expr(f"kll_sketch_get_quantile_bigint(sketch, array({ranks}))"),
        )
        .select("topic", F.inline(F.arrays_zip("per_mille", "delay_ms")), "n_timed")
    )


def drop_probable_duplicates(
    log: DataFrame, window_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """Deduplicate approximately, tracking only each value's fingerprint and its half-window time buckets.

    A record is kept if it is the first arrival in its bucket and both adjacent buckets. No duplicates are missed, but
    a repeat up to a full window away may also be dropped, as may, very rarely, a value with a hash collision.
    """
    bucket_ms = DedupRule(window_ms=window_ms).after
    has_value_and_time = F.expr("rec_value IS NOT NULL AND event_ts IS NOT NULL")
    adjacent_buckets = (
        Window.partitionBy("print").orderBy("cell").rangeBetween(-bucket_ms, bucket_ms)
    )
    first_arrivals = (
        log.filter(has_value_and_time)
        .groupBy(
            fingerprint("rec_value").alias("print"),
            floor_to_bucket("unix_millis(event_ts)", bucket_ms).alias("cell"),
        )
        .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("first"))
        .withColumn("first_nearby", F.min("first").over(adjacent_buckets))
        .filter("first = first_nearby")
        .select(*(f"first.{name}" for name in POSITION), F.lit(True).alias("_won"))
    )
    flagged = log.join(first_arrivals, list(reversed(POSITION)), "left")
    return flagged.filter(F.col("_won") | ~has_value_and_time).select(*log.columns)


def sample_ids(log: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all records for about ``fraction`` of the distinct values, selected by hashing the value and ``seed``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie between 0 and 1, but is {fraction}")
    value_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "rec_value"), 32)
    return log.filter(F.col("rec_value").isNotNull() & (value_hash < fraction * 2**32))


def _shard_id() -> Column:
    return F.spark_partition_id() % MERGE_SHARDS
