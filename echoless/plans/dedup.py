"""Deduplication of stored logs. Unless stated otherwise, the id is the record value and the window is five minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.jobs.daily import CleanTable, IdRegistry
from echoless.jobs.resume import (
    to_ledger_rows,
    load_ledger,
    resume_from_ledger,
    save_ledger,
)
from echoless.model import POSITION, RECORD
from echoless.operators.dedup import (
    drop_duplicates,
    flag_duplicates,
    to_observations,
    with_retained,
    with_verdicts,
)
from echoless.operators.records import with_string_members
from echoless.operators.rule import DEFAULT_WINDOW_MS, PARTITION_RULE, DedupRule
from echoless.operators.spacing import drop_duplicates_of_kept
from echoless.plans.records import JSON_MEMBERS_SQL
from echoless.sources.folders import (
    Location,
    materialize,
    create_scratch_folder,
    resolve_work_folder,
)
from echoless.sources.tables import read_table, table_source

# Predicates that compare a record r with a candidate match s.
NEAR_SQL = "abs(epoch_ms(s.event_ts) - epoch_ms(r.event_ts)) <= 150000"
MATCH_SQL = f"s.rec_value = r.rec_value AND {NEAR_SQL}"
EARLIER_SQL = "(s.arrived_ts, s.partition_no, s.offset_no) < (r.arrived_ts, r.partition_no, r.offset_no)"
EARLIER_IN_PARTITION_SQL = (
    "s.partition_no = r.partition_no AND s.offset_no < r.offset_no"
)


def dedup_window(
    spark: SparkSession, folder: str, window_ms: int = DEFAULT_WINDOW_MS
) -> DataFrame:
    """Deduplicate the input log across all partitions, keeping the first arrival."""
    return drop_duplicates(
        read_table(spark, folder, "input_log"), DedupRule(window_ms=window_ms)
    )


FIRST_ARRIVALS_SQL = f"""
SELECT partition_no, offset_no, rec_key, rec_value, event_ts, arrived_ts FROM input_log r
WHERE NOT EXISTS (FROM input_log s WHERE {MATCH_SQL} AND {EARLIER_SQL})
"""


def flag_input_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return every input record with an ``is_duplicate`` flag, so that dropped records can be audited."""
    return flag_duplicates(read_table(spark, folder, "input_log")).select(
        *RECORD, "is_duplicate"
    )


DUPLICATE_FLAGS_SQL = f"""
SELECT partition_no, offset_no, rec_key, rec_value, event_ts,
       EXISTS (FROM input_log s WHERE {MATCH_SQL} AND {EARLIER_SQL}) AS is_duplicate
FROM input_log r
"""


def dedup_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each partition of the input log independently, in offset order."""
    return drop_duplicates(
        read_table(spark, folder, "input_log"), DedupRule().per_partition()
    ).select(*RECORD)


PARTITION_DEDUP_SQL = f"""
SELECT partition_no, offset_no, rec_key, rec_value, event_ts FROM input_log r
WHERE NOT EXISTS (FROM input_log s WHERE {MATCH_SQL} AND {EARLIER_IN_PARTITION_SQL})
"""


def dedup_except_heartbeats(
    spark: SparkSession, folder: str, heartbeat: str = "keepalive"
) -> DataFrame:
    """Deduplicate the input log but keep all heartbeats, which are given a null id to bypass deduplication."""
    log = read_table(spark, folder, "input_log").withColumn(
        "event_id", F.nullif("rec_value", F.lit(heartbeat))
    )
    return drop_duplicates(log, DedupRule(event_id="event_id")).select(*RECORD)


DEDUP_WITH_HEARTBEATS_SQL = f"""
SELECT * EXCLUDE (is_duplicate) FROM ({DUPLICATE_FLAGS_SQL}) WHERE NOT is_duplicate OR rec_value = 'keepalive'
"""


def dedup_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streaming job's verdict for each input record, including late duplicates that pass as "expired"."""
    log = read_table(spark, folder, "input_log").select(*PARTITION_RULE.columns)
    return with_verdicts(log, PARTITION_RULE).select(*POSITION, "verdict")


# Each record with the latest event time of its earlier matches, and of all earlier observations in its partition.
LATEST_MATCHES_SQL = f"""
SELECT *,
       (SELECT max(epoch_ms(s.event_ts)) FROM input_log s WHERE {MATCH_SQL} AND {EARLIER_IN_PARTITION_SQL}) AS match_ms,
       max(epoch_ms(event_ts)) FILTER (rec_value IS NOT NULL) OVER (
           PARTITION BY partition_no ORDER BY offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
FROM input_log r
"""

RETENTION_STATUS_SQL = f"""
SELECT partition_no, offset_no,
       CASE WHEN rec_value IS NULL OR event_ts IS NULL THEN 'bypassed' WHEN match_ms IS NULL THEN 'new'
            WHEN match_ms >= clock_ms - 3600000 THEN 'dropped' ELSE 'expired' END AS verdict
FROM ({LATEST_MATCHES_SQL})
"""


def dedup_by_json_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the JSON log by the ``event_id`` in each value, even if the rest of the payload differs."""
    parsed_log = materialize(
        with_string_members(read_table(spark, folder, "json_log"), "event_id")
    )
    return drop_duplicates(parsed_log, DedupRule(event_id="event_id")).select(
        *RECORD, "event_id"
    )


JSON_ID_DEDUP_SQL = f"""
WITH log AS ({JSON_MEMBERS_SQL})
SELECT partition_no, offset_no, rec_key, rec_value, event_ts, event_id FROM log r
WHERE NOT EXISTS (FROM log s WHERE s.event_id = r.event_id AND {NEAR_SQL} AND {EARLIER_SQL})
"""


def dedup_by_key_and_value(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the input log per sender, keeping identical messages from different senders."""
    return drop_duplicates(
        read_table(spark, folder, "input_log"), DedupRule().within("rec_key")
    ).select(*RECORD)


SENDER_DEDUP_SQL = f"""
SELECT partition_no, offset_no, rec_key, rec_value, event_ts FROM input_log r
WHERE NOT EXISTS (FROM input_log s WHERE s.rec_key IS NOT DISTINCT FROM r.rec_key AND {MATCH_SQL} AND {EARLIER_SQL})
"""


def dedup_any_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events that start a new burst of their type, by deduplicating a table that is not a topic log."""
    rule = DedupRule(
        event_id="event_type",
        time="ts",
        order=("event_id", "ts", "user_id", "value", "props"),
    )
    return drop_duplicates(read_table(spark, folder, "events"), rule)


BURST_STARTS_SQL = """
WITH numbered AS MATERIALIZED (
    SELECT *, (epoch_us(ts) - (epoch_us(ts) % 1000 + 1000) % 1000) // 1000 AS ms,
           row_number() OVER (
               ORDER BY event_id, ts NULLS FIRST, user_id NULLS FIRST, value NULLS FIRST, props NULLS FIRST) AS arrival
    FROM events
)
SELECT event_id, ts, user_id, event_type, value, props FROM numbered r
WHERE NOT EXISTS (
    FROM numbered s WHERE s.event_type = r.event_type AND abs(s.ms - r.ms) <= 150000 AND s.arrival < r.arrival)
"""


def seen_id_ledger(
    spark: SparkSession, folder: str, ledger_path: Location | None = None
) -> DataFrame:
    """Return the input log's distinct observations, and save those still ``retained`` as the ledger for a later run."""
    observations = to_observations(
        read_table(spark, folder, "input_log"), PARTITION_RULE
    )
    flagged = with_retained(observations, PARTITION_RULE)
    save_ledger(
        flagged.filter("retained"),
        ledger_path or create_scratch_folder(spark, "ledger") / "ledger",
    )
    return to_ledger_rows(flagged, "retained")


DEDUP_STATE_SQL = """
SELECT DISTINCT partition_no, rec_value AS event_id, event_ts AS seen_ts,
       epoch_ms(event_ts) >= max(epoch_ms(event_ts)) OVER (PARTITION BY partition_no) - 3600000 AS retained
FROM input_log WHERE rec_value IS NOT NULL AND event_ts IS NOT NULL
"""


def dedup_resume_from_ledger(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Deduplicate the input log, starting from the state saved by the previous run."""
    work_folder = resolve_work_folder(spark, work_path)
    previous_state = load_ledger(
        spark, table_source(spark, folder, "seen_changelog").path
    )
    log = read_table(spark, folder, "input_log").select(*RECORD)
    return resume_from_ledger(
        log, previous_state, work_folder / "survivors", work_folder / "ledger"
    )


RESUMED_DEDUP_SQL = f"""
WITH clocked AS (
    SELECT *, max(epoch_ms(event_ts)) FILTER (rec_value IS NOT NULL) OVER (
        PARTITION BY partition_no ORDER BY offset_no NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
    FROM (
        FROM input_log
        UNION ALL BY NAME SELECT partition_no, event_id AS rec_value, seen_ts AS event_ts FROM seen_changelog)
)
SELECT partition_no, offset_no, rec_key, rec_value, event_ts FROM clocked r
WHERE offset_no IS NOT NULL AND NOT EXISTS (
    FROM clocked s
    WHERE {MATCH_SQL} AND s.partition_no = r.partition_no AND (s.offset_no IS NULL OR s.offset_no < r.offset_no)
      AND epoch_ms(s.event_ts) >= r.clock_ms - 3600000)
"""


def dedup_daily_load(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Load the input log into a deduplicated table in daily batches, and return that table."""
    table = CleanTable(spark, resolve_work_folder(spark, work_path))
    table.load(read_table(spark, folder, "input_log"))
    return table.read().select(*RECORD, "load_date")


CLEAN_TABLE_SQL = f"""
SELECT * EXCLUDE (arrived_ts), CAST(epoch_ms(epoch_ms(arrived_ts)) AS DATE) AS load_date FROM ({FIRST_ARRIVALS_SQL})
"""


def first_seen_upsert(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Upsert the input log into an id registry in daily batches, and return that registry."""
    registry = IdRegistry(spark, resolve_work_folder(spark, work_path))
    registry.load(read_table(spark, folder, "input_log"))
    return registry.read().drop("arrived_ts")


ID_REGISTRY_SQL = """
SELECT rec_value AS event_id, partition_no, offset_no, rec_key,
       min(event_ts) OVER id AS first_ts, max(event_ts) OVER id AS last_ts, count(*) OVER id AS n_records
FROM input_log WHERE rec_value IS NOT NULL
WINDOW id AS (PARTITION BY rec_value)
QUALIFY row_number() OVER (id ORDER BY arrived_ts, partition_no, offset_no) = 1
"""


def dedup_without_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the input log against *kept* records only, so a steadily repeating id passes every 150 seconds."""
    return drop_duplicates_of_kept(read_table(spark, folder, "input_log")).select(
        *RECORD
    )
