"""Additional streaming jobs, each run by replaying a stored log to completion in arrival order."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.functions.time import END_OF_YEAR_9999_MS
from echoless.model import (
    ARRIVAL_ORDER,
    CONTENT,
    PAIR_HEADERS,
    PAIR_POSITION,
    POSITION,
    RECORD,
)
from echoless.operators.records import WIRE_POSITION
from echoless.operators.rule import ARRIVAL_RULE, DEFAULT_WINDOW_MS, DedupRule
from echoless.plans.dedup import EARLIER_SQL, MATCH_SQL, NEAR_SQL
from echoless.plans.jobs import WITHIN_JOIN_RETENTION_SQL
from echoless.plans.joins import PAIR_CONTENT_SQL, PAIR_POSITION_SQL, JOIN_CONDITION_SQL
from echoless.plans.records import JSON_MEMBERS_SQL
from echoless.sources.folders import Location, resolve_work_folder
from echoless.sources.topics import TopicStore
from echoless.streaming.dedup import DedupJob
from echoless.streaming.ingest import WireIngestJob
from echoless.streaming.join import JoinJob
from echoless.streaming.replay import Replay
from echoless.streaming.storms import StormAlertJob
from echoless.streaming.tables import (
    AccountEventsJob,
    CountByValueJob,
    DuplicateRateJob,
    LatestByKeyJob,
    TableJob,
)

# True if record s arrived before record r, by at most one hour.
WITHIN_RETENTION_SQL = (
    f"{EARLIER_SQL} AND epoch_ms(r.arrived_ts) - epoch_ms(s.arrived_ts) <= 3600000"
)


def _run_stream_dedup(
    spark: SparkSession, folder: str, work_path: Location | None, rule: DedupRule
) -> DataFrame:
    work_dir = resolve_work_folder(spark, work_path)
    replay = Replay.of_tables(work_dir, folder, ARRIVAL_ORDER, "input_log")
    output_topic = TopicStore(spark, work_dir / "topics").topic("output")
    replay.drive(
        DedupJob(
            spark,
            work_dir / "state",
            *replay.sources,
            [output_topic],
            rule,
            keep_changelog=False,
        )
    )
    return output_topic.read().select(*RECORD)


def _run_table_job(
    spark: SparkSession,
    folder: str,
    work_path: Location | None,
    source_table: str,
    job_class: type[TableJob],
) -> DataFrame:
    work_dir = resolve_work_folder(spark, work_path)
    replay = Replay.of_tables(work_dir, folder, ARRIVAL_ORDER, source_table)
    job = job_class(spark, work_dir / "state", *replay.sources, work_dir / "table")
    replay.drive(job)
    return job.read()


def dedup_stream(
    spark: SparkSession,
    folder: str,
    work_path: Location | None = None,
    window_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """Deduplicate the input stream across partitions, retaining each record's state for one hour after arrival."""
    return _run_stream_dedup(
        spark, folder, work_path, replace(ARRIVAL_RULE, window_ms=window_ms)
    )


STREAM_DEDUP_SQL = f"""
SELECT partition_no, offset_no, rec_key, rec_value, event_ts FROM input_log r
WHERE NOT EXISTS (FROM input_log s WHERE {MATCH_SQL} AND {WITHIN_RETENTION_SQL})
"""


def stream_dedup_shared_clock(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Deduplicate the input stream, expiring state one hour behind global stream time (the maximum event time seen).

    Late records beyond that cutoff are forwarded. Stream time advances per record rather than per micro-batch,
    so the result does not depend on batch size.
    """
    return _run_stream_dedup(spark, folder, work_path, DedupRule().expiring())


GLOBAL_STREAM_TIME_DEDUP_SQL = f"""
SELECT partition_no, offset_no, rec_key, rec_value, event_ts
FROM (
    SELECT *, max(epoch_ms(event_ts)) FILTER (rec_value IS NOT NULL) OVER (
        ORDER BY arrived_ts, partition_no, offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
    FROM input_log
) r
WHERE NOT EXISTS (FROM input_log s WHERE {MATCH_SQL} AND {EARLIER_SQL} AND epoch_ms(s.event_ts) >= clock_ms - 3600000)
"""


def count_by_key(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Re-key the input records by value and return the running count per key."""
    return _run_table_job(spark, folder, work_path, "input_log", CountByValueJob)


COUNTS_BY_VALUE_SQL = """
SELECT rec_value AS rec_key, count(*) AS n_records FROM input_log WHERE rec_value IS NOT NULL GROUP BY rec_value
"""


def stream_dedup_count(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Return running counts of deduplicated events per account in the JSON log."""
    return _run_table_job(spark, folder, work_path, "json_log", AccountEventsJob)


ACCOUNT_EVENTS_SQL = f"""
WITH log AS ({JSON_MEMBERS_SQL})
SELECT account, count(*) FILTER (NOT is_duplicate) AS n_events, count(*) FILTER (is_duplicate) AS n_duplicates
FROM (
    SELECT account,
           EXISTS (FROM log s WHERE s.event_id = r.event_id AND {NEAR_SQL} AND {WITHIN_RETENTION_SQL}) AS is_duplicate
    FROM log r WHERE account IS NOT NULL
)
GROUP BY account
"""


def stream_duplicate_rate(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Return hourly counts of received, duplicate and bypassed input records, for monitoring."""
    return _run_table_job(spark, folder, work_path, "input_log", DuplicateRateJob)


HOURLY_DUPLICATE_RATE_SQL = f"""
SELECT to_timestamp(floor(epoch_ms(arrived_ts) / 3600000) * 3600) AS hour_start, count(*) AS n_records,
       count(*) FILTER (is_duplicate) AS n_duplicates,
       count(*) FILTER (rec_value IS NULL OR event_ts IS NULL) AS n_bypassed,
       n_records - n_duplicates - n_bypassed AS n_new, n_duplicates / n_records AS duplicate_rate
FROM (SELECT *, EXISTS (FROM input_log s WHERE {MATCH_SQL} AND {WITHIN_RETENTION_SQL}) AS is_duplicate FROM input_log r)
GROUP BY hour_start
"""


def stream_latest_by_key(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Return the latest input record per key, as in a compacted topic. A null value (tombstone) deletes its key."""
    return _run_table_job(spark, folder, work_path, "input_log", LatestByKeyJob).select(
        *CONTENT, *POSITION
    )


LATEST_BY_KEY_SQL = """
SELECT rec_key, rec_value, event_ts, partition_no, offset_no FROM input_log WHERE rec_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY arrived_ts DESC, partition_no DESC, offset_no DESC) = 1
    AND rec_value IS NOT NULL
"""


def stream_ingest_records(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Ingest the raw records and return the union of valid and quarantined rows, distinguished by ``status``."""
    work_dir = resolve_work_folder(spark, work_path)
    replay = Replay.of_tables(work_dir, folder, ["offset_no"], "wire_records")
    job = WireIngestJob(
        spark,
        work_dir / "state",
        *replay.sources,
        work_dir / "records",
        work_dir / "quarantine",
    )
    replay.drive(job)
    valid_df = job.records().withColumn("status", F.lit("ok"))
    return valid_df.unionByName(
        job.quarantined().select(*WIRE_POSITION, "status"), allowMissingColumns=True
    )


VALIDATED_RECORDS_SQL = f"""
SELECT topic, partition_no, offset_no,
       CASE WHEN status = 'ok' THEN try(decode(key_bytes)) END AS rec_key,
       CASE WHEN status = 'ok' THEN try(decode(value_bytes)) END AS rec_value,
       CASE WHEN status = 'ok' THEN make_timestamptz(event_ms * 1000) END AS event_ts, status
FROM (
    SELECT DISTINCT *,
           CASE WHEN key_bytes IS NOT NULL AND try(decode(key_bytes)) IS NULL THEN 'bad_key'
                WHEN value_bytes IS NOT NULL AND try(decode(value_bytes)) IS NULL THEN 'bad_value'
                WHEN event_ms BETWEEN 0 AND {END_OF_YEAR_9999_MS} THEN 'ok' ELSE 'bad_time' END AS status
    FROM wire_records
)
"""


def stream_dedup_join(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Deduplicate the request and reply streams, then join them, in a single job."""
    work_dir = resolve_work_folder(spark, work_path)
    replay = Replay.of_tables(work_dir, folder, ARRIVAL_ORDER, "left_log", "right_log")
    joined_topic = TopicStore(spark, work_dir / "topics").topic("joined", PAIR_HEADERS)
    replay.drive(
        JoinJob(
            spark, work_dir / "state", *replay.sources, joined_topic, dedup=ARRIVAL_RULE
        )
    )
    return joined_topic.read().select(*PAIR_POSITION, *CONTENT)


STREAM_DEDUP_THEN_JOIN_SQL = f"""
SELECT {PAIR_POSITION_SQL}, {PAIR_CONTENT_SQL}
FROM (FROM left_log r WHERE NOT EXISTS (FROM left_log s WHERE {MATCH_SQL} AND {WITHIN_RETENTION_SQL})) l
JOIN (FROM right_log r WHERE NOT EXISTS (FROM right_log s WHERE {MATCH_SQL} AND {WITHIN_RETENTION_SQL})) r
ON {JOIN_CONDITION_SQL} AND {WITHIN_JOIN_RETENTION_SQL}
"""


def stream_outer_join(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Left outer join the request and reply streams, keeping requests with no matching reply."""
    work_dir = resolve_work_folder(spark, work_path)
    replay = Replay.of_tables(work_dir, folder, ARRIVAL_ORDER, "left_log", "right_log")
    header_schema = f"{PAIR_HEADERS}, left_value string, right_value string"
    joined_topic = TopicStore(spark, work_dir / "topics").topic("joined", header_schema)
    job = JoinJob(
        spark, work_dir / "state", *replay.sources, joined_topic, left_outer=True
    )
    if not job.is_finished():
        replay.drive(job)
    job.finish()
    return joined_topic.read().select(
        *PAIR_POSITION, "rec_key", "left_value", "right_value"
    )


LEFT_OUTER_JOIN_SQL = f"""
SELECT {PAIR_POSITION_SQL}, l.rec_key, l.rec_value AS left_value, r.rec_value AS right_value
FROM left_log l LEFT JOIN right_log r ON {JOIN_CONDITION_SQL} AND {WITHIN_JOIN_RETENTION_SQL}
WHERE l.rec_key IS NOT NULL AND l.rec_value IS NOT NULL AND l.event_ts IS NOT NULL
"""


def stream_retry_storms(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Return one alert for the start of each retry storm: ten or more arrivals of an ID within five minutes."""
    work_dir = resolve_work_folder(spark, work_path)
    replay = Replay.of_tables(work_dir, folder, ARRIVAL_ORDER, "input_log")
    job = StormAlertJob(spark, work_dir / "state", *replay.sources, work_dir / "alerts")
    replay.drive(job)
    return job.alerts()


STORM_ALERTS_SQL = f"""
SELECT partition_no, offset_no, rec_value AS event_id, arrived_ts AS alert_ts
FROM (
    SELECT *, 1 + (
        SELECT count(*) FROM input_log s
        WHERE s.rec_value = r.rec_value AND {EARLIER_SQL} AND epoch_ms(r.arrived_ts) - epoch_ms(s.arrived_ts) <= 300000
    ) AS level
    FROM input_log r WHERE rec_value IS NOT NULL
)
QUALIFY level >= 10 AND lag(level) OVER (PARTITION BY rec_value ORDER BY arrived_ts, partition_no, offset_no) < 10
"""
