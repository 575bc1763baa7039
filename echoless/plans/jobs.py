"""End-to-end plans for the deduplication, join and re-key jobs. Each runs until all available input is processed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.functions.time import SECOND_MS
from echoless.jobs.consumer import ConsumerGroup, PositionTable
from echoless.jobs.producer import publish, publish_committed, write_receipt_report
from echoless.model import (
    CONTENT,
    LINE_HEADERS,
    LINE_ID,
    LINE_ORDER,
    POSITION,
    RECORD,
    SEND_HEADERS,
    SEND_ID,
    SEND_ORDER,
    SOURCE_HEADERS,
    SOURCE_POSITION,
)
from echoless.operators.join import DEFAULT_JOIN_WINDOW_MS
from echoless.operators.records import Extractor, JsonMember, union_with_label
from echoless.operators.rule import (
    DEFAULT_RETENTION_MS,
    DEFAULT_WINDOW_MS,
    PARTITION_RULE,
    DedupRule,
)
from echoless.plans.dedup import EARLIER_IN_PARTITION_SQL, LATEST_MATCHES_SQL, MATCH_SQL
from echoless.plans.delivery import PUBLISHED_SQL, SENT_EARLIER_SQL
from echoless.plans.joins import PAIR_CONTENT_SQL, JOIN_CONDITION_SQL
from echoless.plans.records import PARSED_LINES_SQL
from echoless.settings import get_broker_servers
from echoless.sources.broker import Broker
from echoless.sources.folders import (
    Folder,
    Location,
    create_scratch_folder,
    resolve_work_folder,
)
from echoless.sources.tables import read_table
from echoless.sources.topics import Topic, TopicStore, header_names
from echoless.streaming.dedup import DedupJob
from echoless.streaming.ingest import LineIngestJob
from echoless.streaming.join import JoinJob
from echoless.streaming.rekey import ForwardJob, RekeyJob
from echoless.streaming.replay import Replay

OUTPUT_GROUP = "output-reader"
WITHIN_JOIN_RETENTION_SQL = (
    "abs(epoch_ms(l.arrived_ts) - epoch_ms(r.arrived_ts)) <= 86400000"
)


def _consume(topic: Topic, work_dir: Folder) -> DataFrame:
    group = ConsumerGroup(
        OUTPUT_GROUP,
        topic,
        PositionTable(work_dir.spark, work_dir / "positions"),
        work_dir / "deliveries",
    )
    group.poll()
    return group.delivered()


def dedup_job(
    spark: SparkSession,
    folder: str,
    work_path: Location | None = None,
    window_ms: int = DEFAULT_WINDOW_MS,
    retention_ms: int = DEFAULT_RETENTION_MS,
) -> DataFrame:
    """Stream the input log, deduplicate within each partition, and write the result to two topics.

    Return the union of both topics, labelled by ``sink``. The output topic is read through a consumer group.
    """
    rule = replace(PARTITION_RULE, window_ms=window_ms, retention_ms=retention_ms)
    work_dir = resolve_work_folder(spark, work_path)
    replay = Replay.of_tables(work_dir, folder, ["offset_no"], "input_log")
    store = TopicStore(spark, work_dir / "topics")
    through = store.topic("through")
    output = store.topic("output")
    replay.drive(
        DedupJob(spark, work_dir / "state", *replay.sources, [through, output], rule)
    )
    return union_with_label(
        "sink", through=through.read(), output=_consume(output, work_dir)
    ).select("sink", *RECORD)


DEDUP_JOB_OUTPUT_SQL = f"""
SELECT unnest(['through', 'output']) AS sink, partition_no, offset_no, rec_key, rec_value, event_ts
FROM ({LATEST_MATCHES_SQL}) WHERE match_ms IS NULL OR match_ms < clock_ms - 3600000
"""


def join_job(
    spark: SparkSession,
    folder: str,
    work_path: Location | None = None,
    window_ms: int = DEFAULT_JOIN_WINDOW_MS,
) -> DataFrame:
    """Run a stream-stream join of the request and reply logs and return the joined topic's records."""
    work_dir = resolve_work_folder(spark, work_path)
    replay = Replay.of_tables(work_dir, folder, ["arrived_ts"], "left_log", "right_log")
    joined = TopicStore(spark, work_dir / "topics").topic("joined")
    replay.drive(JoinJob(spark, work_dir / "state", *replay.sources, joined, window_ms))
    return joined.read().select(*CONTENT)


JOINED_TOPIC_SQL = f"SELECT {PAIR_CONTENT_SQL} FROM left_log l JOIN right_log r ON {JOIN_CONDITION_SQL} AND {WITHIN_JOIN_RETENTION_SQL}"


def rekey_job(
    spark: SparkSession,
    folder: str,
    work_path: Location | None = None,
    reset: bool = True,
) -> DataFrame:
    """Re-key the input log by value via an intermediate topic and return the output topic's records.

    The job is reset first unless ``reset`` is false.
    """
    work_dir = resolve_work_folder(spark, work_path)
    replay = Replay.of_tables(work_dir, folder, ["offset_no"], "input_log")
    store = TopicStore(spark, work_dir / "topics")
    through = store.topic("through", SOURCE_HEADERS)
    output = store.topic("output", SOURCE_HEADERS)
    job = RekeyJob(spark, work_dir / "state", *replay.sources, through, output)
    if reset:
        job.reset()
    replay.drive(job)
    return output.read().select(*SOURCE_POSITION, *RECORD)


def json_dedup_rekey_job(
    spark: SparkSession,
    folder: str,
    work_path: Location | None = None,
    id_extractor: Extractor = JsonMember("event_id"),
    key_extractor: Extractor = JsonMember("account"),
    window_ms: int = DEFAULT_WINDOW_MS,
    retention_ms: int = DEFAULT_RETENTION_MS,
) -> DataFrame:
    """Stream the JSON log, deduplicate by the payload's event ID, re-key the records, and write them to two topics.

    Return the output topic's records, each with its source partition, source offset and ``event_id``.
    """
    rule = replace(PARTITION_RULE, window_ms=window_ms, retention_ms=retention_ms)
    work_dir = resolve_work_folder(spark, work_path)
    replay = Replay.of_tables(work_dir, folder, ["offset_no"], "json_log")
    store = TopicStore(spark, work_dir / "topics")
    through, output = (
        store.topic(name, f"{SOURCE_HEADERS}, event_id string")
        for name in ("through", "output")
    )
    replay.drive(
        RekeyJob(
            spark,
            work_dir / "state",
            *replay.sources,
            through,
            output,
            key_extractor,
            rule,
            id_extractor,
        )
    )
    return output.read().select(*SOURCE_POSITION, *RECORD, "event_id")


def reprocess(
    spark: SparkSession,
    folder: str,
    work_path: Location | None = None,
    window_ms: int = 10 * SECOND_MS,
) -> DataFrame:
    """Deduplicate the input log, then reset the job and replay the log with a different window into a separate topic.

    Return the second run's output; ``recovered`` flags the records that the first run dropped.
    """
    work_dir = resolve_work_folder(spark, work_path)
    rule = DedupRule().per_partition()
    store = TopicStore(spark, work_dir / "topics")
    first_output = store.topic("first-run")
    second_output = store.topic("second-run")
    for output, run_rule in (
        (first_output, rule),
        (second_output, replace(rule, window_ms=window_ms)),
    ):
        replay = Replay.of_tables(
            create_scratch_folder(spark, "replay"), folder, ["offset_no"], "input_log"
        )
        job = DedupJob(spark, work_dir / "state", *replay.sources, [output], run_rule)
        job.reset()
        replay.drive(job)
    first_run_positions = first_output.read().select(
        *POSITION, F.lit(False).alias("recovered")
    )
    comparison = second_output.read().join(
        first_run_positions, ["offset_no", "partition_no"], "left"
    )
    return comparison.fillna({"recovered": True}).select(*RECORD, "recovered")


RECOVERED_RECORDS_SQL = f"""
SELECT partition_no, offset_no, rec_key, rec_value, event_ts,
       EXISTS (FROM input_log s WHERE {MATCH_SQL} AND {EARLIER_IN_PARTITION_SQL}) AS recovered
FROM input_log r
WHERE NOT EXISTS (
    FROM input_log s
    WHERE s.rec_value = r.rec_value AND abs(epoch_ms(s.event_ts) - epoch_ms(r.event_ts)) <= 5000
      AND {EARLIER_IN_PARTITION_SQL})
"""


def console_dedup_job(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Ingest console lines into a topic, deduplicate the messages, and return the records of both sink topics."""
    work_dir = resolve_work_folder(spark, work_path)
    replay = Replay.of_tables(work_dir, folder, ["read_ts", *LINE_ID], "console_lines")
    store = TopicStore(spark, work_dir / "topics")
    input_topic, through, output = (
        store.topic(name, LINE_HEADERS) for name in ("input", "through", "output")
    )
    rule = DedupRule(order=LINE_ORDER).expiring(arrival_time="event_ts")
    replay.drive(
        LineIngestJob(
            spark,
            work_dir / "ingest",
            *replay.sources,
            input_topic,
            work_dir / "quarantine",
        ),
        DedupJob(spark, work_dir / "dedup", input_topic, [through, output], rule),
    )
    return union_with_label(
        "sink", through=through.read(), output=output.read()
    ).select("sink", *LINE_ID, *CONTENT)


DELIVERED_LINES_SQL = f"""
WITH lines AS (SELECT * EXCLUDE (rejected) FROM ({PARSED_LINES_SQL}) WHERE NOT rejected)
SELECT unnest(['through', 'output']) AS sink, * FROM lines r
WHERE NOT EXISTS (
    FROM lines s WHERE {MATCH_SQL} AND (s.event_ts, s.file_id, s.line_no) < (r.event_ts, r.file_id, r.line_no))
"""


def publish_dedup_job(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Publish committed sends to the input topic, deduplicate by value, and consume the output topic.

    Records published in one call are streamed in event-time order. A transaction that commits between calls is
    processed after all previously published records, so only the first delivered copy of a duplicate is kept.
    """
    work_dir = resolve_work_folder(spark, work_path)
    store = TopicStore(spark, work_dir / "topics")
    input_topic, through, output = (
        store.topic(name, SEND_HEADERS) for name in ("input", "through", "output")
    )
    sends = read_table(spark, folder, "producer_sends").filter(
        F.col("topic") == input_topic.name
    )
    publish_committed(store, sends, read_table(spark, folder, "txn_calls"))
    replay = Replay(work_dir, SEND_ORDER, published=input_topic)
    replay.drive(
        DedupJob(
            spark,
            work_dir / "state",
            *replay.sources,
            [through, output],
            DedupRule(order=SEND_ORDER),
        )
    )
    return _consume(output, work_dir).select(*SEND_ID, *CONTENT)


DELIVERED_SENDS_SQL = f"""
WITH sends AS (SELECT DISTINCT * FROM producer_sends WHERE topic = 'input' AND {PUBLISHED_SQL})
SELECT producer_id, seq_no, rec_key, rec_value, event_ts FROM sends r
WHERE NOT EXISTS (FROM sends s WHERE {MATCH_SQL} AND {SENT_EARLIER_SQL})
"""


def publish_join_job(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Publish sends idempotently to the left and right topics, join the topics, and return the joined records."""
    work_dir = resolve_work_folder(spark, work_path)
    store = TopicStore(spark, work_dir / "topics")
    sends = read_table(spark, folder, "producer_sends").filter(
        "txn_id IS NULL AND topic IN ('left', 'right')"
    )
    publish(store, sends)
    write_receipt_report(store, work_dir / "receipts")
    left = store.topic("left", SEND_HEADERS)
    right = store.topic("right", SEND_HEADERS)
    joined = store.topic(
        "joined",
        "left_producer bigint, left_seq bigint, right_producer bigint, right_seq bigint",
    )
    JoinJob(
        spark, work_dir / "state", left, right, joined, wait_ms=None
    ).run_available()
    return joined.read().select(*header_names(joined.headers), *CONTENT)


JOINED_SENDS_SQL = f"""
WITH sends AS (SELECT DISTINCT * FROM producer_sends WHERE txn_id IS NULL)
SELECT l.producer_id AS left_producer, l.seq_no AS left_seq, r.producer_id AS right_producer, r.seq_no AS right_seq,
       {PAIR_CONTENT_SQL}
FROM sends l JOIN sends r ON l.topic = 'left' AND r.topic = 'right' AND {JOIN_CONDITION_SQL}
"""


def copy_through_topic(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Stream the input log to the output topic via an intermediate topic and return the output records."""
    work_dir = resolve_work_folder(spark, work_path)
    replay = Replay.of_tables(work_dir, folder, ["offset_no"], "input_log")
    store = TopicStore(spark, work_dir / "topics")
    through = store.topic("through")
    output = store.topic("output")
    replay.drive(
        ForwardJob(spark, work_dir / "first", *replay.sources, [through]),
        ForwardJob(spark, work_dir / "second", through, [output]),
    )
    return output.read().select(*RECORD)


INPUT_RECORDS_SQL = (
    "SELECT partition_no, offset_no, rec_key, rec_value, event_ts FROM input_log"
)


def copy_to_two_topics(
    spark: SparkSession, folder: str, work_path: Location | None = None
) -> DataFrame:
    """Fan out the input log to two topics in a single streaming pass and return their union, labelled by ``sink``."""
    work_dir = resolve_work_folder(spark, work_path)
    replay = Replay.of_tables(work_dir, folder, ["offset_no"], "input_log")
    store = TopicStore(spark, work_dir / "topics")
    through = store.topic("through")
    output = store.topic("output")
    replay.drive(
        ForwardJob(spark, work_dir / "state", *replay.sources, [through, output])
    )
    return union_with_label(
        "sink", through=through.read(), output=output.read()
    ).select("sink", *RECORD)


FORWARDED_RECORDS_SQL = (
    f"SELECT unnest(['through', 'output']) AS sink, * FROM ({INPUT_RECORDS_SQL})"
)


def run_all_jobs(
    spark: SparkSession,
    folder: str,
    work_path: Location | None = None,
    topics: Broker | TopicStore | None = None,
) -> DataFrame:
    """Smoke-test a deployment: load the three logs into topics, run all three jobs, and return output by ``job``.

    Unless ``topics`` is given, topics are stored on the brokers in ``spark.echoless.brokerServers``, or in the work
    folder if that is unset. They are prefixed with "trial-" and should initially be empty. Subsequent calls with
    the same ``work_path`` load only new files, and the jobs resume from their checkpoints.
    """
    work_dir = resolve_work_folder(spark, work_path)
    servers = get_broker_servers(spark)
    topics = topics or (
        Broker(spark, servers) if servers else TopicStore(spark, work_dir / "topics")
    )

    def get_topic(name: str) -> Topic:
        return topics.topic(f"trial-{name}")

    for name in ("input", "left", "right"):
        replay = Replay.of_tables(work_dir / name, folder, ["offset_no"], f"{name}_log")
        replay.drive(
            ForwardJob(
                spark, work_dir / name / "load", *replay.sources, [get_topic(name)]
            )
        )
    DedupJob(
        spark, work_dir / "dedup", get_topic("input"), [get_topic("dedup")]
    ).run_available()
    JoinJob(
        spark,
        work_dir / "join",
        get_topic("left"),
        get_topic("right"),
        get_topic("join"),
        wait_ms=None,
    ).run_available()
    RekeyJob(
        spark,
        work_dir / "rekey",
        get_topic("input"),
        get_topic("through"),
        get_topic("rekey"),
    ).run_available()
    return union_with_label(
        "job", **{name: get_topic(name).read() for name in ("dedup", "join", "rekey")}
    ).select("job", *RECORD)
