"""Estimate deduplication settings and duplicate risk from historical traffic."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoless.functions.time import MINUTE_MS, floor_to_bucket
from echoless.operators.dedup import flag_duplicates
from echoless.operators.join import IS_JOINABLE
from echoless.operators.rule import DedupRule
from echoless.operators.running import with_running_aggregates
from echoless.sources.folders import materialize


def count_repeat_gaps(log: DataFrame) -> DataFrame:
    """Return the frequency ``n`` of each gap (in ms) between consecutive distinct event times per key and value.

    Timestamps are sorted within ten-minute buckets, which hold at most 600,000 distinct values. Across buckets, only
    the first and last timestamp of each are compared.
    """
    message_columns = ["rec_key", "rec_value"]
    buckets = (
        log.filter(IS_JOINABLE)
        .withColumn("ms", F.unix_millis("event_ts"))
        .groupBy(floor_to_bucket("ms", 10 * MINUTE_MS).alias("cell"), *message_columns)
        .agg(F.sort_array(F.collect_set("ms")).alias("times"))
    )
    bucket_gaps_sql = (
        "transform(slice(times, 2, size(times)), (ms, i) -> ms - times[i])"
    )
    return (
        buckets.selectExpr(
            "cell",
            *message_columns,
            "times[0] AS first",
            "element_at(times, -1) AS last",
            f"{bucket_gaps_sql} AS gaps",
        )
        .withColumn(
            "previous",
            F.lag("last").over(
                Window.partitionBy(
                    F.xxhash64(*message_columns), *message_columns
                ).orderBy("cell")
            ),
        )
        .selectExpr("explode(array_append(gaps, first - previous)) AS gap")
        .filter("gap IS NOT NULL")
        .groupBy("gap")
        .agg(F.count("*").alias("n"))
    )


def estimate_dedup_window(log: DataFrame) -> DataFrame:
    """Find the gap threshold that best separates quick retries from real recurrences.

    This is k-means clustering (k=2) of the log-transformed gaps. In one dimension, running sums give the loss at every
    threshold, so the optimum is exact. Returns one row, or no rows if there are fewer than two distinct gaps.
    """
    gaps = materialize(count_repeat_gaps(log)).withColumn("logs", F.expr("n * ln(gap)"))
    n_gaps, log_gap_sum = gaps.selectExpr(
        "coalesce(sum(n), 0)", "coalesce(sum(logs), 0)"
    ).first()
    return (
        with_running_aggregates(
            gaps, [], ["gap"], n_before=("sum", "n"), logs_before=("sum", "logs")
        )
        .selectExpr(
            f"{n_gaps}L AS n_gaps",
            "gap",
            "n_before + n AS n_short",
            "logs_before + logs AS short_logs",
        )
        .filter("n_short < n_gaps")
        .withColumn("short_mean", F.expr("short_logs / n_short"))
        .withColumn(
            "long_mean",
            (log_gap_sum - F.col("short_logs")) / F.expr("n_gaps - n_short"),
        )
        .orderBy(
            F.expr(
                "pow(long_mean - short_mean, 2) * n_short * (n_gaps - n_short)"
            ).desc(),
            "gap",
        )
        .limit(1)
        .selectExpr(
            "n_gaps",
            "gap AS cut_ms",
            "2 * gap AS window_ms",
            "n_short",
            "exp(short_mean) AS typical_short_ms",
            "exp(long_mean) AS typical_long_ms",
        )
    )


def estimate_duplicate_risk(
    log: DataFrame,
    train_cutoff: datetime,
    prior_weight: float = 10.0,
    rule: DedupRule = DedupRule(),
) -> DataFrame:
    """Estimate each key's duplicate ``risk`` from arrivals before ``train_cutoff``, with test counts from the rest.

    The risk is the mean of a beta posterior: the key's own duplicate rate, smoothed towards the overall rate with
    ``prior_weight`` pseudo-observations, so that noise does not dominate for keys with little history.
    """
    if prior_weight <= 0:
        raise ValueError(f"the prior weight must be positive, but is {prior_weight}")
    key_counts = materialize(
        flag_duplicates(log, rule)
        .withColumn("is_test", F.col("arrived_ts") >= F.lit(train_cutoff))
        .groupBy("rec_key")
        .agg(
            F.expr("count_if(NOT is_test) AS n_train"),
            F.expr("count_if(NOT is_test AND is_duplicate) AS n_train_duplicates"),
            F.expr("count_if(is_test) AS n_test"),
            F.expr("count_if(is_test AND is_duplicate) AS n_test_duplicates"),
        )
    )
    overall_rate = key_counts.selectExpr(
        "(sum(n_train_duplicates) + 1) / (sum(n_train) + 2)"
    ).scalar()
    risk = (F.col("n_train_duplicates") + prior_weight * overall_rate) / (
        F.col("n_train") + prior_weight
    )
    return key_counts.filter("n_test > 0").select(
        "rec_key", "n_test", "n_test_duplicates", risk.alias("risk")
    )
