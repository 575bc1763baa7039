"""Producer and consumer plans: publishing, consumer group reads and delivery audits."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.jobs.consumer import ConsumerGroup, PositionTable
from echoless.jobs.producer import publish, publish_committed
from echoless.model import CONTENT, RECORD, SEND_ID
from echoless.operators.positions import find_rewinds, lag_by_group, plan_rewind
from echoless.operators.transactions import (
    audit_producer_sequences,
    get_shadowed_sends,
    get_transaction_outcomes,
)
from echoless.plans.dedup import MATCH_SQL
from echoless.sources.folders import Folder, Location, materialize, resolve_work_folder
from echoless.sources.tables import read_table, table_source
from echoless.sources.topics import TopicStore

PUBLISHED_SQL = """(txn_id IS NULL OR txn_id IN (
    SELECT txn_id FROM txn_calls WHERE call_name = 'commit'
    EXCEPT SELECT txn_id FROM txn_calls WHERE call_name = 'abort'))"""
SENT_EARLIER_SQL = (
    "(s.event_ts, s.producer_id, s.seq_no) < (r.event_ts, r.producer_id, r.seq_no)"
)

# Latest committed offset and log bounds for each consumer group and input log partition.
GROUP_POSITIONS_SQL = """
SELECT *, (SELECT arg_max(next_offset, commit_no) FROM group_commits c
           WHERE c.group_name = g.group_name AND c.partition_no = p.partition_no) AS next_offset
FROM (SELECT DISTINCT group_name FROM group_commits) g,
     (SELECT partition_no, min(offset_no) AS first_offset, max(offset_no) + 1 AS end_offset FROM input_log GROUP BY 1) p
"""


def publish_atomic(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Publish each transaction atomically and return the committed records across all topics."""
    store = TopicStore(spark, resolve_work_folder(spark, work_path))
    sends = read_table(spark, folder, "producer_sends").filter("txn_id IS NOT NULL")
    committed = publish_committed(store, sends, read_table(spark, folder, "txn_calls"))
    return committed.select(*SEND_ID, "txn_id", "topic", *CONTENT)


COMMITTED_SENDS_SQL = f"""
SELECT DISTINCT producer_id, seq_no, txn_id, topic, rec_key, rec_value, event_ts FROM producer_sends
WHERE txn_id IS NOT NULL AND {PUBLISHED_SQL}
"""


def write_idempotent(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Append non-transactional sends idempotently and return them with their assigned partitions and offsets."""
    store = TopicStore(spark, resolve_work_folder(spark, work_path))
    sends = read_table(spark, folder, "producer_sends").filter("txn_id IS NULL")
    return publish(store, sends).select(*SEND_ID, "topic", *RECORD)


def txn_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each transaction's outcome (committed, aborted, open or unknown), send and topic counts, and duration."""
    return get_transaction_outcomes(
        read_table(spark, folder, "producer_sends"),
        read_table(spark, folder, "txn_calls"),
    )


TRANSACTION_OUTCOMES_SQL = """
SELECT txn_id,
       CASE WHEN bool_or(call_name = 'abort') THEN 'aborted' WHEN bool_or(call_name = 'commit') THEN 'committed'
            WHEN count(call_name) > 0 THEN 'open' ELSE 'unknown' END AS outcome,
       count(seq_no) AS n_sends, count(DISTINCT topic) AS n_topics,
       max(epoch_ms(call_ts)) FILTER (call_name IN ('commit', 'abort'))
       - min(epoch_ms(call_ts)) FILTER (call_name = 'begin') AS duration_ms
FROM (SELECT DISTINCT * FROM producer_sends UNION ALL BY NAME FROM txn_calls)
WHERE txn_id IS NOT NULL GROUP BY txn_id
"""


def producer_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each producer's retried and missing sends based on its sequence numbers."""
    return audit_producer_sequences(read_table(spark, folder, "producer_sends"))


DELIVERY_AUDIT_SQL = """
WITH sends AS (
    SELECT producer_id, count(*) AS n,
           coalesce(seq_no - lag(seq_no) OVER (PARTITION BY producer_id ORDER BY seq_no) - 1, 0) AS skipped
    FROM producer_sends GROUP BY producer_id, seq_no
)
SELECT producer_id, CAST(sum(n) AS BIGINT) AS n_attempts, count(*) AS n_sends, count(*) FILTER (n > 1) AS n_retried,
       max(n) AS max_attempts, CAST(sum(skipped) AS BIGINT) AS n_missing, count(*) FILTER (skipped > 0) AS n_gaps
FROM sends GROUP BY producer_id
"""


def aborted_shadowing(
    spark: SparkSession, folder: str, topic: str = "input"
) -> DataFrame:
    """Return the committed sends that deduplication would drop if it also read aborted or open transactions."""
    sends = read_table(spark, folder, "producer_sends").filter(F.col("topic") == topic)
    return get_shadowed_sends(sends, read_table(spark, folder, "txn_calls"))


SHADOWED_SENDS_SQL = f"""
WITH sends AS (SELECT DISTINCT *, {PUBLISHED_SQL} AS published FROM producer_sends WHERE topic = 'input')
SELECT r.producer_id, r.seq_no, r.txn_id, r.rec_value, r.event_ts, count(*) AS n_shadows
FROM sends r JOIN sends s ON {MATCH_SQL} AND {SENT_EARLIER_SQL}
WHERE r.published GROUP BY ALL HAVING NOT bool_or(s.published)
"""


def _load_position_table(work_dir: Folder, folder: str) -> PositionTable:
    positions = PositionTable(work_dir.spark, work_dir / "positions")
    positions.upsert(read_table(work_dir.spark, folder, "group_commits"), "commit-log")
    return positions


def consume_incremental(
    spark: SparkSession,
    folder: str,
    work_path: Location | None = None,
    group: str = "auditor",
) -> DataFrame:
    """Resume a consumer group on the input log and return each delivered record with its partition's saved offset."""
    work_dir = resolve_work_folder(spark, work_path)
    source = table_source(spark, folder, "input_log")
    consumer = ConsumerGroup(
        group, source, _load_position_table(work_dir, folder), work_dir / "deliveries"
    )
    return consumer.with_saved_offset(consumer.poll()).select(*RECORD, "saved_offset")


UNREAD_RECORDS_SQL = """
SELECT partition_no, offset_no, rec_key, rec_value, event_ts,
       max(offset_no) OVER (PARTITION BY partition_no) + 1 AS saved_offset
FROM input_log r
WHERE offset_no >= coalesce(
    (SELECT arg_max(next_offset, commit_no) FROM group_commits c
     WHERE group_name = 'auditor' AND c.partition_no = r.partition_no), offset_no)
"""


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report consumer lag for each group and input log partition."""
    return lag_by_group(
        read_table(spark, folder, "input_log"),
        read_table(spark, folder, "group_commits"),
    )


GROUP_LAG_SQL = f"""
SELECT group_name, g.partition_no, next_offset, end_offset, count(offset_no) AS n_waiting,
       min(arrived_ts) AS oldest_waiting_ts
FROM ({GROUP_POSITIONS_SQL}) g
LEFT JOIN input_log r ON r.partition_no = g.partition_no AND offset_no >= coalesce(next_offset, first_offset)
GROUP BY ALL
"""


def commit_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Find commits that moved a group's offset backwards and count the records subject to redelivery."""
    return find_rewinds(
        read_table(spark, folder, "input_log"),
        read_table(spark, folder, "group_commits"),
    )


REWINDS_SQL = """
SELECT *, (SELECT count(*) FROM input_log r
           WHERE r.partition_no = c.partition_no
             AND offset_no >= to_offset AND offset_no < from_offset) AS n_redelivered
FROM (
    SELECT commit_no, group_name, partition_no,
           lag(next_offset) OVER (PARTITION BY group_name, partition_no ORDER BY commit_no) AS from_offset,
           next_offset AS to_offset
    FROM group_commits QUALIFY to_offset < from_offset
) c
"""


def rewind_to_time(
    spark: SparkSession,
    folder: str,
    work_path: Location | None = None,
    to: datetime = datetime(2025, 3, 6, tzinfo=UTC),
) -> DataFrame:
    """Reset each group's offsets to event time ``to`` and report how many records will be replayed or skipped."""
    positions = _load_position_table(resolve_work_folder(spark, work_path), folder)
    rewind_plan = materialize(
        plan_rewind(read_table(spark, folder, "input_log"), positions.read(), to)
    )
    positions.move(
        rewind_plan.withColumnRenamed("new_offset", "next_offset"),
        f"rewind-{uuid4().hex}",
    )
    return rewind_plan


SEEK_TO_TIMESTAMP_SQL = f"""
WITH moves AS (
    SELECT group_name, partition_no, coalesce(next_offset, first_offset) AS old_offset,
           coalesce((SELECT min(offset_no) FROM input_log r
                     WHERE r.partition_no = g.partition_no AND event_ts >= TIMESTAMPTZ '2025-03-06 00:00:00+00'),
                    end_offset) AS new_offset
    FROM ({GROUP_POSITIONS_SQL}) g
)
SELECT group_name, partition_no, old_offset, new_offset,
       count(*) FILTER (offset_no >= new_offset AND offset_no < old_offset) AS n_replayed,
       count(*) FILTER (offset_no >= old_offset AND offset_no < new_offset) AS n_skipped
FROM moves JOIN input_log USING (partition_no) GROUP BY ALL
"""
