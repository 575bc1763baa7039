"""Deduplication reports: duplicate counts, their sources, and the effect of alternative settings."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoless.functions.json import decode_string_member, with_json_members
from echoless.functions.time import MINUTE_MS, floor_to_bucket, utc_date
from echoless.model import ARRIVAL_ORDER, CONTENT
from echoless.operators.comparison import (
    block_columns,
    has_match,
    partition_for_comparison,
    window_bounds_sql,
    with_time_columns,
    with_earlier_extremes,
)
from echoless.operators.dedup import drop_duplicates, flag_duplicates, to_observations
from echoless.operators.expiry import (
    DROPPED,
    EXPIRED,
    fast_path_verdict,
    resolve_ambiguous_verdicts,
)
from echoless.operators.join import prefix_with_side, interval_join
from echoless.operators.rule import DEFAULT_RETENTION_MS, DEFAULT_WINDOW_MS, DedupRule
from echoless.operators.skew import find_hot_keys, salted_lookup_join
from echoless.operators.sliding import (
    nearest_gap_ms,
    cumulative_window,
    with_sliding_sums,
)
from echoless.sources.folders import materialize


def duplicates_by_sender(log: DataFrame, rule: DedupRule = DedupRule()) -> DataFrame:
    """Count the records, duplicates and retries for each record key, including null.

    A retry is a duplicate with the same key, id and exact event time as an earlier arrival.
    """
    is_observation = F.col(rule.event_id).isNotNull() & F.col(rule.time).isNotNull()
    return (
        flag_duplicates(log, rule)
        .groupBy(*dict.fromkeys(("rec_key", *rule.keys, rule.time)))
        .agg(
            F.count("*").alias("n_copies"),
            F.count_if("is_duplicate").alias("n_duplicates"),
        )
        .groupBy("rec_key")
        .agg(
            F.sum("n_copies").alias("n_records"),
            F.sum("n_duplicates").alias("n_duplicates"),
            F.sum(F.when(is_observation, F.col("n_copies") - 1).otherwise(0)).alias(
                "n_retries"
            ),
        )
        .withColumn("duplicate_rate", F.expr("n_duplicates / n_records"))
    )


def most_duplicated_ids(
    log: DataFrame, top_n: int = 100, rule: DedupRule = DedupRule()
) -> DataFrame:
    """Return the ``top_n`` ids by duplicate count, ranked from 1, with ties broken by id."""
    order_columns = (F.desc("n_duplicates"), F.asc("event_id"))
    return (
        flag_duplicates(log.filter(F.col(rule.event_id).isNotNull()), rule)
        .groupBy(F.col(rule.event_id).alias("event_id"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if("is_duplicate").alias("n_duplicates"),
        )
        .filter("n_duplicates > 0")
        .orderBy(*order_columns)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*order_columns)).alias("rank_no"), "*"
        )
        .withColumn("n_kept", F.expr("n_records - n_duplicates"))
    )


def find_bursts(log: DataFrame, gap_ms: int = DEFAULT_WINDOW_MS // 2) -> DataFrame:
    """Sessionize each value into bursts of two or more records with event time gaps of at most ``gap_ms``.

    Records in the same gap-sized time cell always belong to the same burst, so bursts are built from one aggregate
    row per cell. A value has at most about 4,000 such rows per week, regardless of its record count.
    """
    join_keys = ["_cell", "rec_value"]
    records = log.filter("rec_value IS NOT NULL AND event_ts IS NOT NULL").select(
        *CONTENT, floor_to_bucket("unix_millis(event_ts)", gap_ms + 1).alias("_cell")
    )
    cell_stats = records.groupBy(*join_keys).agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count("*").alias("n"),
    )
    previous_ts = F.lag("last_ts").over(
        Window.partitionBy("rec_value").orderBy("_cell")
    )
    is_same_burst = F.unix_millis("first_ts") - F.unix_millis(previous_ts) <= gap_ms
    burst_window = Window.partitionBy("rec_value", "start_ts")
    cell_bursts = (
        cell_stats.withColumn(
            "opens_ts", F.when(is_same_burst, None).otherwise(F.col("first_ts"))
        )
        .withColumn(
            "start_ts",
            F.max("opens_ts").over(cumulative_window(["rec_value"], "_cell")),
        )
        .withColumns(
            {
                "end_ts": F.max("last_ts").over(burst_window),
                "n_records": F.sum("n").over(burst_window),
            }
        )
        .filter("n_records > 1")
    )
    senders = records.select(*join_keys, "rec_key").distinct()
    return (
        salted_lookup_join(
            senders,
            cell_bursts,
            join_keys,
            ["rec_key"],
            crowds=find_hot_keys(records, join_keys),
        )
        .groupBy(
            F.col("rec_value").alias("event_id"), "start_ts", "end_ts", "n_records"
        )
        .agg(F.count_distinct("rec_key").alias("n_keys"))
    )


def find_cross_partition_duplicates(
    log: DataFrame, window_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """Return the records kept by per-partition deduplication that match an earlier arrival in another partition.

    ``first_partition`` and ``first_offset`` identify the earliest such match. Within a partition, deduplicated records
    with the same value are more than half a window apart, so each observation joins to at most two per partition.
    """
    rule = DedupRule(window_ms=window_ms)
    records = log.filter("rec_value IS NOT NULL AND event_ts IS NOT NULL").select(
        *ARRIVAL_ORDER, *CONTENT
    )
    deduplicated = prefix_with_side(
        drop_duplicates(records, rule.per_partition()), "left", key="rec_value"
    )
    candidates = prefix_with_side(records.drop("rec_key"), "right", key="rec_value")
    left_arrival, right_arrival = (
        F.struct(f"{side}_arrived_ts", f"{side}_partition", f"{side}_offset")
        for side in ("left", "right")
    )
    return (
        interval_join(
            deduplicated,
            candidates,
            "rec_value",
            rule.before,
            rule.after,
            sparse_left=True,
        )
        .filter(
            (F.col("left_partition") != F.col("right_partition"))
            & (right_arrival < left_arrival)
        )
        .groupBy("left_offset", "left_partition", "left_rec_key", "rec_value")
        .agg(F.min(right_arrival).alias("first"))
        .selectExpr(
            "left_partition AS partition_no",
            "left_offset AS offset_no",
            "left_rec_key AS rec_key",
            "rec_value",
            "first.right_partition AS first_partition",
            "first.right_offset AS first_offset",
        )
    )


def sweep_windows(
    log: DataFrame, windows_ms: Sequence[int], rule: DedupRule = DedupRule()
) -> DataFrame:
    """Count the records the rule would keep and drop for each window size, ignoring expiry.

    Any number of window sizes takes one shuffle, partitioned for the widest, and three sorts. A record is compared
    only for windows that reach its nearest neighbour in time; for the others it is kept and suppresses nothing.
    """
    rules = [
        replace(rule, window_ms=ms, retention_ms=None, arrival_time=None)
        for ms in sorted(set(windows_ms))
    ]
    widest_rule = rules[-1]
    widths = [F.lit(candidate.window_ms).cast("bigint") for candidate in rules]
    _, after = window_bounds_sql(widest_rule, "_window")
    exploded = (
        partition_for_comparison(
            with_time_columns(log, widest_rule).filter("_ms IS NOT NULL"),
            widest_rule,
            repeats=len(rules),
        )
        .withColumn("_gap", nearest_gap_ms(block_columns(widest_rule)))
        .withColumn("_window", F.explode(F.array(*widths)))
        .filter(f"_copy OR _gap <= {after}")
    )
    duplicates = with_earlier_extremes(exploded, widest_rule, "_window").filter(
        F.col("_home") & has_match(widest_rule, "_window")
    )
    report_rows = (
        F.struct(
            width.alias("window_ms"),
            F.count_if(F.col("_window") == width).alias("n_dropped"),
        )
        for width in widths
    )
    report = duplicates.agg(F.array(*report_rows).alias("report")).select(
        F.inline("report")
    )
    n_records = log.select(F.count("*")).scalar()
    return report.select(
        "window_ms", (n_records - F.col("n_dropped")).alias("n_kept"), "n_dropped"
    )


def sweep_retentions(
    log: DataFrame,
    retention_minutes: Sequence[int],
    rule: DedupRule = DedupRule().per_partition().expiring(),
) -> DataFrame:
    """For each retention period, count the duplicates the rule would catch and those it would miss due to expiry."""
    retentions = sorted(set(retention_minutes))
    observations = with_time_columns(log.select(*rule.columns), rule).filter(
        "_ms IS NOT NULL"
    )
    duplicates = materialize(
        with_earlier_extremes(
            partition_for_comparison(observations, rule), rule
        ).filter(F.col("_home") & has_match(rule))
    )
    classified = (
        duplicates.withColumn("_minutes", F.explode(F.lit(retentions)))
        .withColumn("_horizon", F.expr(f"_clock - _minutes * {MINUTE_MS}L"))
        .select(
            *observations.columns,
            "_minutes",
            "_horizon",
            fast_path_verdict(rule).alias("_verdict"),
        )
    )
    report_rows = (
        F.expr(
            f"struct({minutes} AS retention_minutes,"
            f" count_if(_minutes = {minutes} AND _verdict = '{DROPPED}') AS n_caught,"
            f" count_if(_minutes = {minutes} AND _verdict = '{EXPIRED}') AS n_missed)"
        )
        for minutes in retentions
    )
    return (
        resolve_ambiguous_verdicts(classified, observations, rule)
        .agg(F.array(*report_rows).alias("report"))
        .select(F.inline("report"))
    )


def peak_state_sizes(
    log: DataFrame, retention_ms: int = DEFAULT_RETENTION_MS
) -> DataFrame:
    """Return the peak number of distinct observations in one retention period, per partition and UTC event date."""
    counts_by_timestamp = (
        to_observations(log, DedupRule().per_partition())
        .distinct()
        .groupBy("partition_no", "event_ts")
        .agg(F.count("*").alias("n"))
        .withColumn("_ms", F.unix_millis("event_ts"))
    )
    return (
        with_sliding_sums(
            counts_by_timestamp, ["partition_no"], retention_ms, 0, {"load": "n"}
        )
        .groupBy("partition_no", utc_date("event_ts").alias("event_date"))
        .agg(
            F.expr("sum(n) AS n_sightings"),
            F.expr("max(load) AS peak_load"),
            F.expr("max_by(event_ts, struct(load, -_ms)) AS peak_ts"),
        )
    )


def find_conflicting_payloads(
    log: DataFrame, content_fields: Sequence[str], id_field: str = "event_id"
) -> DataFrame:
    """Return the ids whose JSON payloads differ in ``content_fields``, with the first payload received for each."""
    return (
        with_json_members(log, "rec_value", [id_field], content_fields)
        .select(
            decode_string_member(F.col("members")[0]).alias("event_id"),
            F.slice("members", 2, len(content_fields)).alias("content"),
            F.struct(*ARRIVAL_ORDER, "rec_value").alias("first"),
        )
        .filter("event_id IS NOT NULL")
        .groupBy("event_id", "content")
        .agg(F.count("*").alias("n_records"), F.min("first").alias("first"))
        .groupBy("event_id")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_versions"),
            F.min("first")["rec_value"].alias("first_value"),
        )
        .filter("n_versions > 1")
    )
