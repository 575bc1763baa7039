"""Topic profiling: partition skew and event-time lateness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.functions.time import DAY_MS, HOUR_MS
from echoless.model import POSITION
from echoless.operators.rule import DEFAULT_WINDOW_MS
from echoless.operators.running import with_running_aggregates


def profile_partitions(log: DataFrame) -> DataFrame:
    """Return each partition's record and key counts, offset range, total value bytes and most frequent key."""
    key_stats = log.groupBy("partition_no", "rec_key").agg(
        F.expr("count(*) AS n"),
        F.expr("min(offset_no) AS first_offset"),
        F.expr("max(offset_no) AS last_offset"),
        F.expr("sum(coalesce(octet_length(rec_value), 0)) AS value_bytes"),
    )
    return key_stats.groupBy("partition_no").agg(
        F.expr("sum(n) AS n_records"),
        F.expr("sum(IF(rec_key IS NULL, n, 0)) AS n_keyless"),
        F.expr("count(rec_key) AS n_keys"),
        F.expr("min(first_offset) AS first_offset"),
        F.expr("max(last_offset) AS last_offset"),
        F.expr("sum(value_bytes) AS value_bytes"),
        F.expr(
            "min_by(rec_key, struct(-n, rec_key)) FILTER (WHERE rec_key IS NOT NULL) AS top_key"
        ),
        F.expr("max(IF(rec_key IS NULL, 0, n)) AS top_key_records"),
    )


def profile_lateness(
    logs: DataFrame, tolerance_ms: int = DEFAULT_WINDOW_MS // 2
) -> DataFrame:
    """Return a lateness histogram for each ``topic`` and partition.

    A record's lateness is how far its event time is behind the maximum event time up to its offset.
    """
    scope = ["topic", "partition_no"]
    event_times = logs.select("topic", *POSITION, F.unix_millis("event_ts").alias("ms"))
    return (
        with_running_aggregates(event_times, scope, ["offset_no"], clock=("max", "ms"))
        .withColumn("late", F.expr("greatest(clock, ms) - ms"))
        .groupBy(*scope)
        .agg(
            F.expr("count_if(late IS NULL) AS n_untimed"),
            F.expr("count_if(late = 0) AS n_in_order"),
            F.expr(f"count_if(late > 0 AND late <= {tolerance_ms}) AS n_within_reach"),
            F.expr(
                f"count_if(late > {tolerance_ms} AND late <= {HOUR_MS}) AS n_within_hour"
            ),
            F.expr(
                f"count_if(late > {max(tolerance_ms, HOUR_MS)} AND late <= {DAY_MS}) AS n_within_day"
            ),
            F.expr(f"count_if(late > {max(tolerance_ms, DAY_MS)}) AS n_beyond_day"),
            F.expr("max(late) AS max_lateness_ms"),
        )
    )
