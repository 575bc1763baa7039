"""Batch joins of the request and reply logs, and join reports. The default window is plus or minus five minutes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from echoless.functions.text import join_values
from echoless.model import (
    CONTENT,
    PAIR_POSITION,
    RECORD,
    SOURCE_HEADERS,
    SOURCE_POSITION,
)
from echoless.operators import join_reports as reports
from echoless.operators.dedup import drop_duplicates
from echoless.operators.join import (
    DEFAULT_JOIN_WINDOW_MS,
    ValueJoiner,
    nearest_join,
    split_sides,
    unmatched_records,
    window_join,
    deduplicate_records,
)
from echoless.operators.matching import match_one_to_one
from echoless.operators.records import (
    rename_to_source_position,
    select_key,
    union_with_label,
    with_string_members,
)
from echoless.operators.rule import DedupRule
from echoless.plans.dedup import EARLIER_IN_PARTITION_SQL, MATCH_SQL
from echoless.plans.records import JSON_MEMBERS_SQL
from echoless.sources.folders import materialize, create_scratch_folder
from echoless.sources.tables import read_table
from echoless.sources.topics import TopicStore

# SQL fragments for joining a left record (alias l) to a right record (alias r).
LAG_SQL = "(epoch_ms(r.event_ts) - epoch_ms(l.event_ts))"
SAME_KEY_SQL = (
    "l.rec_key = r.rec_key AND l.rec_value IS NOT NULL AND r.rec_value IS NOT NULL"
)
JOIN_CONDITION_SQL = f"{SAME_KEY_SQL} AND abs({LAG_SQL}) <= 300000"
PAIR_POSITION_SQL = """l.partition_no AS left_partition, l.offset_no AS left_offset,
r.partition_no AS right_partition, r.offset_no AS right_offset"""
PAIR_CONTENT_SQL = """l.rec_key, 'left=' || l.rec_value || ', right=' || r.rec_value AS rec_value,
greatest(l.event_ts, r.event_ts) AS event_ts"""
JOINABLE_RECORDS_SQL = """
SELECT * FROM (SELECT 'left' AS side, * FROM left_log UNION ALL BY NAME SELECT 'right' AS side, * FROM right_log)
WHERE rec_key IS NOT NULL AND rec_value IS NOT NULL AND event_ts IS NOT NULL
"""


def _read_join_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "left_log"), read_table(spark, folder, "right_log")


def join_logs(
    spark: SparkSession, folder: str, window_ms: int = DEFAULT_JOIN_WINDOW_MS
) -> DataFrame:
    """Return all request-reply pairs that share a join key and fall within the window."""
    return window_join(*_read_join_inputs(spark, folder), window_ms).select(
        *PAIR_POSITION, *CONTENT, "lag_ms"
    )


PAIRS_SQL = f"""
SELECT {PAIR_POSITION_SQL}, {PAIR_CONTENT_SQL}, {LAG_SQL} AS lag_ms FROM left_log l JOIN right_log r ON {JOIN_CONDITION_SQL}
"""


def joined_values(
    spark: SparkSession, folder: str, joiner: ValueJoiner = join_values
) -> DataFrame:
    """Return each pair's left and right values with the ``joiner`` output, to validate a joiner before deployment."""
    pairs = window_join(*_read_join_inputs(spark, folder), joiner=joiner)
    return pairs.select(*PAIR_POSITION, "left_value", "right_value", "rec_value")


JOINED_VALUES_SQL = f"""
SELECT {PAIR_POSITION_SQL}, l.rec_value AS left_value, r.rec_value AS right_value,
       'left=' || left_value || ', right=' || right_value AS rec_value
FROM left_log l JOIN right_log r ON {JOIN_CONDITION_SQL}
"""


def join_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unmatched records that the inner join drops from either side, with the reason for each."""
    return unmatched_records(*_read_join_inputs(spark, folder))


UNMATCHED_SQL = f"""
WITH usable AS ({JOINABLE_RECORDS_SQL})
SELECT side, partition_no, offset_no, rec_key,
       CASE WHEN rec_key IS NULL OR rec_value IS NULL OR event_ts IS NULL THEN 'unusable'
            WHEN EXISTS (FROM usable r WHERE r.side <> l.side AND r.rec_key = l.rec_key) THEN 'out_of_window'
            ELSE 'key_absent' END AS reason
FROM (SELECT 'left' AS side, * FROM left_log UNION ALL BY NAME SELECT 'right' AS side, * FROM right_log) l
WHERE NOT EXISTS (FROM usable r WHERE r.side <> l.side AND {JOIN_CONDITION_SQL})
"""


def join_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Join each request to its nearest reply in event time, avoiding fan-out from multiple replies."""
    return nearest_join(*_read_join_inputs(spark, folder))


NEAREST_PAIRS_SQL = f"""
SELECT * FROM ({PAIRS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY left_partition, left_offset ORDER BY abs(lag_ms), lag_ms, right_partition, right_offset) = 1
"""


def join_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Match requests to replies one-to-one, taking the pairs closest in event time first."""
    return match_one_to_one(*_read_join_inputs(spark, folder))


def dedup_then_join(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each log per partition before joining, so retries do not produce duplicate pairs."""
    left, right = _read_join_inputs(spark, folder)
    combined = union_with_label(
        "side", left=left.select(*RECORD), right=right.select(*RECORD)
    )
    deduplicated = materialize(
        drop_duplicates(combined, DedupRule().per_partition().within("side"))
    )
    return window_join(*split_sides(deduplicated)).select(*PAIR_POSITION, *CONTENT)


DEDUP_THEN_JOIN_SQL = f"""
SELECT {PAIR_POSITION_SQL}, {PAIR_CONTENT_SQL}
FROM (FROM left_log r WHERE NOT EXISTS (FROM left_log s WHERE {MATCH_SQL} AND {EARLIER_IN_PARTITION_SQL})) l
JOIN (FROM right_log r WHERE NOT EXISTS (FROM right_log s WHERE {MATCH_SQL} AND {EARLIER_IN_PARTITION_SQL})) r
ON {JOIN_CONDITION_SQL}
"""


def join_then_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Join the logs and deduplicate the output, so each joined value is emitted once per burst of duplicates.

    Exact duplicates on either side are dropped before the join, since they would only produce duplicate pairs.
    """
    left, right = (
        materialize(deduplicate_records(log_df))
        for log_df in _read_join_inputs(spark, folder)
    )
    pairs = materialize(window_join(left, right).select(*PAIR_POSITION, *CONTENT))
    return drop_duplicates(pairs, DedupRule(order=("event_ts", *PAIR_POSITION)))


JOIN_THEN_DEDUP_SQL = f"""
WITH pairs AS (SELECT * EXCLUDE (lag_ms) FROM ({PAIRS_SQL}))
SELECT * FROM pairs r WHERE NOT EXISTS (
    FROM pairs s
    WHERE {MATCH_SQL} AND (s.event_ts, s.left_partition, s.left_offset, s.right_partition, s.right_offset)
                        < (r.event_ts, r.left_partition, r.left_offset, r.right_partition, r.right_offset))
"""


def rekey_then_join(spark: SparkSession, folder: str) -> DataFrame:
    """Re-key the JSON log by its ``account`` field via a repartition topic, then join it with the replies."""
    repartition_topic = TopicStore(spark, create_scratch_folder(spark, "rekey")).topic(
        "by-account", SOURCE_HEADERS
    )
    rekeyed = select_key(
        with_string_members(read_table(spark, folder, "json_log"), "account"), "account"
    )
    repartition_topic.append(rename_to_source_position(rekeyed), SOURCE_POSITION)
    left = repartition_topic.read().select(*SOURCE_POSITION, *CONTENT).toDF(*RECORD)
    return window_join(left, read_table(spark, folder, "right_log")).select(
        *PAIR_POSITION, *CONTENT
    )


PAIRS_BY_ACCOUNT_SQL = f"""
SELECT {PAIR_POSITION_SQL}, {PAIR_CONTENT_SQL}
FROM (SELECT * REPLACE (account AS rec_key) FROM ({JSON_MEMBERS_SQL})) l JOIN right_log r ON {JOIN_CONDITION_SQL}
"""


def join_fanout_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Report join fan-out per key to identify the keys that inflate the output."""
    return reports.fanout_by_key(*_read_join_inputs(spark, folder))


FANOUT_BY_KEY_SQL = f"""
WITH usable AS ({JOINABLE_RECORDS_SQL})
SELECT rec_key, count(*) FILTER (side = 'left') AS n_left, count(*) FILTER (side = 'right') AS n_right,
       CAST(sum(n_partners) // 2 AS BIGINT) AS n_pairs, max(n_partners) AS max_partners
FROM (SELECT *, (SELECT count(*) FROM usable r WHERE r.side <> l.side AND {JOIN_CONDITION_SQL}) AS n_partners FROM usable l)
GROUP BY rec_key
"""


def join_window_sweep(
    spark: SparkSession, folder: str, window_seconds: Sequence[int] = (10, 60, 300, 900)
) -> DataFrame:
    """Count matched records, unmatched records and output pairs for each candidate join window."""
    return reports.sweep_join_windows(*_read_join_inputs(spark, folder), window_seconds)


PAIRS_BY_WINDOW_SQL = f"""
WITH usable AS ({JOINABLE_RECORDS_SQL}), counted AS (
    SELECT window_seconds, side, (
        SELECT count(*) FROM usable r
        WHERE r.side <> l.side AND r.rec_key = l.rec_key AND abs({LAG_SQL}) <= window_seconds * 1000) AS n
    FROM (SELECT unnest([10, 60, 300, 900]) AS window_seconds) LEFT JOIN usable l ON true
)
SELECT window_seconds, CAST(sum(n) // 2 AS BIGINT) AS n_pairs,
       count(*) FILTER (side = 'left' AND n > 0) AS matched_left,
       count(*) FILTER (side = 'right' AND n > 0) AS matched_right,
       count(*) FILTER (side = 'left' AND n = 0) AS unmatched_left,
       count(*) FILTER (side = 'right' AND n = 0) AS unmatched_right
FROM counted GROUP BY window_seconds
"""


def join_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Report the hourly request match rate and the mean lag between request and reply."""
    return reports.hourly_match_rate(*_read_join_inputs(spark, folder))


HOURLY_MATCH_RATE_SQL = f"""
SELECT to_timestamp(floor(epoch_ms(l.event_ts) / 3600000) * 3600) AS hour_start,
       count(DISTINCT (l.partition_no, l.offset_no)) AS n_left,
       count(DISTINCT (l.partition_no, l.offset_no)) FILTER (r.offset_no IS NOT NULL) AS n_matched,
       n_matched / n_left AS match_rate, count(r.offset_no) AS n_pairs, avg({LAG_SQL}) AS mean_lag_ms
FROM ({JOINABLE_RECORDS_SQL}) l LEFT JOIN right_log r ON {JOIN_CONDITION_SQL}
WHERE side = 'left' GROUP BY hour_start
"""


def copartition_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shared join keys that span multiple partitions. An empty result means the logs are co-partitioned."""
    return reports.find_cross_partition_keys(*_read_join_inputs(spark, folder))


CROSS_PARTITION_KEYS_SQL = f"""
SELECT rec_key, n_partitions, count(left_offset) AS n_pairs,
       count(*) FILTER (left_partition <> right_partition) AS n_split_pairs
FROM (
    SELECT rec_key, count(DISTINCT partition_no) AS n_partitions FROM ({JOINABLE_RECORDS_SQL})
    GROUP BY rec_key HAVING n_partitions > 1 AND count(DISTINCT side) = 2
) LEFT JOIN ({PAIRS_SQL}) USING (rec_key)
GROUP BY ALL
"""
