"""Reports on the duplicates in the stored logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from echoless.operators import dedup_reports as reports
from echoless.operators.lineage import group_linked_records, trace_duplicates
from echoless.operators.records import with_string_members
from echoless.plans.dedup import (
    DUPLICATE_FLAGS_SQL,
    EARLIER_IN_PARTITION_SQL,
    EARLIER_SQL,
    LATEST_MATCHES_SQL,
    MATCH_SQL,
)
from echoless.plans.records import JSON_MEMBERS_SQL
from echoless.sources.tables import read_table


def duplicate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates per sender, distinguishing retries from new sends."""
    return reports.duplicates_by_sender(read_table(spark, folder, "input_log"))


DUPLICATES_BY_SENDER_SQL = f"""
SELECT rec_key, count(*) AS n_records, count(*) FILTER (is_duplicate) AS n_duplicates,
       count(*) FILTER (is_retry) AS n_retries, n_duplicates / n_records AS duplicate_rate
FROM (
    SELECT rec_key, EXISTS (FROM input_log s WHERE {MATCH_SQL} AND {EARLIER_SQL}) AS is_duplicate,
           EXISTS (FROM input_log s WHERE s.rec_key IS NOT DISTINCT FROM r.rec_key AND s.rec_value = r.rec_value
                                      AND s.event_ts = r.event_ts AND {EARLIER_SQL}) AS is_retry
    FROM input_log r
)
GROUP BY rec_key
"""


def duplicate_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bursts of duplicates for each id, showing how long the id stays suppressed."""
    return reports.find_bursts(read_table(spark, folder, "input_log"))


BURSTS_SQL = """
WITH gaps AS (
    SELECT *, epoch_ms(event_ts) - lag(epoch_ms(event_ts)) OVER (PARTITION BY rec_value ORDER BY event_ts) AS gap
    FROM input_log WHERE rec_value IS NOT NULL AND event_ts IS NOT NULL
)
SELECT rec_value AS event_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS n_records,
       count(DISTINCT rec_key) AS n_keys
FROM (SELECT *, count(*) FILTER (gap > 150000) OVER (PARTITION BY rec_value ORDER BY event_ts) AS burst FROM gaps)
GROUP BY rec_value, burst HAVING n_records > 1
"""


def top_duplicated_ids(spark: SparkSession, folder: str, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` ids with the most duplicates, with their record counts before and after deduplication."""
    return reports.most_duplicated_ids(read_table(spark, folder, "input_log"), top_n)


MOST_DUPLICATED_IDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_duplicates DESC, event_id) AS INT) AS rank_no, *,
       n_records - n_duplicates AS n_kept
FROM (
    SELECT rec_value AS event_id, count(*) AS n_records, count(*) FILTER (is_duplicate) AS n_duplicates
    FROM ({DUPLICATE_FLAGS_SQL}) GROUP BY rec_value HAVING n_duplicates > 0
)
QUALIFY rank_no <= 100
"""


def dedup_scope_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicates missed by per-partition deduplication because their earlier copies are in other partitions."""
    return reports.find_cross_partition_duplicates(
        read_table(spark, folder, "input_log")
    )


CROSS_PARTITION_DUPLICATES_SQL = f"""
SELECT r.partition_no, r.offset_no, r.rec_key, r.rec_value,
       s.partition_no AS first_partition, s.offset_no AS first_offset
FROM (FROM input_log r WHERE NOT EXISTS (FROM input_log s WHERE {MATCH_SQL} AND {EARLIER_IN_PARTITION_SQL})) r
JOIN input_log s ON {MATCH_SQL} AND {EARLIER_SQL} AND s.partition_no <> r.partition_no
QUALIFY row_number() OVER (
    PARTITION BY r.partition_no, r.offset_no ORDER BY s.arrived_ts, s.partition_no, s.offset_no) = 1
"""


def dedup_window_sweep(
    spark: SparkSession,
    folder: str,
    windows_ms: Sequence[int] = (1, 10_000, 60_000, 300_000, 3_600_000),
) -> DataFrame:
    """Count the input records that would be dropped with each window size."""
    return reports.sweep_windows(read_table(spark, folder, "input_log"), windows_ms)


DROPS_BY_WINDOW_SQL = f"""
SELECT window_ms, (SELECT count(*) FROM input_log) - n_dropped AS n_kept, n_dropped
FROM (
    SELECT window_ms, (
        SELECT count(DISTINCT (r.partition_no, r.offset_no))
        FROM input_log r JOIN input_log s ON s.rec_value = r.rec_value AND {EARLIER_SQL}
        WHERE epoch_ms(s.event_ts) - epoch_ms(r.event_ts) + window_ms // 2 BETWEEN 0 AND window_ms) AS n_dropped
    FROM (SELECT unnest(CAST([1, 10000, 60000, 300000, 3600000] AS BIGINT[])) AS window_ms)
)
"""


def retention_sweep(
    spark: SparkSession, folder: str, minutes: Sequence[int] = (5, 15, 60, 360, 1440)
) -> DataFrame:
    """Count the late duplicates that would be missed with each retention period."""
    return reports.sweep_retentions(read_table(spark, folder, "input_log"), minutes)


MISSES_BY_RETENTION_SQL = f"""
WITH ages AS (SELECT clock_ms - match_ms AS age FROM ({LATEST_MATCHES_SQL}))
SELECT retention_minutes,
       (SELECT count(*) FROM ages WHERE age <= retention_minutes * 60000) AS n_caught,
       (SELECT count(*) FROM ages WHERE age > retention_minutes * 60000) AS n_missed
FROM (SELECT unnest([5, 15, 60, 360, 1440]) AS retention_minutes)
"""


def payload_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids in the JSON log that have conflicting payloads, where deduplication would lose information."""
    return reports.find_conflicting_payloads(
        read_table(spark, folder, "json_log"), ["kind", "account", "amount"]
    )


CONFLICTING_PAYLOADS_SQL = f"""
WITH contents AS (
    SELECT *, list_transform(
        json_extract(document, ['$.kind', '$.account', '$.amount']),
        lambda member: CASE WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                            THEN CAST(CAST(CAST(member AS VARCHAR) AS DECIMAL(38, 12)) AS VARCHAR)
                            ELSE coalesce(CAST(member AS VARCHAR), 'null') END) AS content
    FROM ({JSON_MEMBERS_SQL}) WHERE event_id IS NOT NULL
)
SELECT event_id, count(*) AS n_records, count(DISTINCT content) AS n_versions,
       first(rec_value ORDER BY arrived_ts, partition_no, offset_no) AS first_value
FROM contents GROUP BY event_id HAVING n_versions > 1
"""


def state_size_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of observations held in state per partition and day, for capacity planning."""
    return reports.peak_state_sizes(read_table(spark, folder, "input_log"))


STATE_PEAKS_SQL = """
WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY partition_no ORDER BY epoch_ms(event_ts) RANGE 3600000 PRECEDING) AS n_held
    FROM (SELECT DISTINCT partition_no, rec_value, event_ts FROM input_log)
    WHERE rec_value IS NOT NULL AND event_ts IS NOT NULL
)
SELECT partition_no, CAST(epoch_ms(epoch_ms(event_ts)) AS DATE) AS event_date, count(*) AS n_sightings,
       max(n_held) AS peak_load, first(event_ts ORDER BY n_held DESC, event_ts) AS peak_ts
FROM loads GROUP BY ALL
"""


def duplicate_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each dropped input record through its chain of earlier duplicates to the record that was kept."""
    return trace_duplicates(read_table(spark, folder, "input_log"))


LINEAGE_SQL = f"""
WITH RECURSIVE parents AS (
    SELECT r.partition_no, r.offset_no, s.partition_no AS parent_partition, s.offset_no AS parent_offset
    FROM input_log r JOIN input_log s ON {MATCH_SQL} AND {EARLIER_SQL}
    QUALIFY row_number() OVER (
        PARTITION BY r.partition_no, r.offset_no ORDER BY s.arrived_ts, s.partition_no, s.offset_no) = 1
), walks AS (
    SELECT *, parent_partition AS root_partition, parent_offset AS root_offset, CAST(1 AS BIGINT) AS hops FROM parents
    UNION ALL
    SELECT w.partition_no, w.offset_no, w.parent_partition, w.parent_offset, p.parent_partition, p.parent_offset,
           hops + 1
    FROM walks w JOIN parents p ON p.partition_no = w.root_partition AND p.offset_no = w.root_offset
)
SELECT * FROM walks QUALIFY hops = max(hops) OVER (PARTITION BY partition_no, offset_no)
"""


def linked_id_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the attempts of each event in the JSON log, even if a retry changed its id or its request token."""
    log = with_string_members(
        read_table(spark, folder, "json_log"), "event_id", "token"
    )
    return group_linked_records(log, "event_id", "token")


CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE log AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY arrived_ts, partition_no, offset_no) AS arrival FROM ({JSON_MEMBERS_SQL})
), links AS (
    SELECT a.arrival AS one, b.arrival AS other FROM log a JOIN log b USING (event_id)
    UNION SELECT a.arrival, b.arrival FROM log a JOIN log b USING (token)
), reached AS (
    SELECT arrival, arrival AS one FROM log UNION SELECT arrival, other FROM reached JOIN links USING (one)
), groups AS (
    SELECT arrival, min(one) AS first_arrival, count(*) AS group_size FROM reached GROUP BY arrival
)
SELECT r.partition_no, r.offset_no, f.partition_no AS first_partition, f.offset_no AS first_offset, group_size,
       r.arrival <> first_arrival AS is_duplicate
FROM log r JOIN groups USING (arrival) JOIN log f ON f.arrival = first_arrival
"""
