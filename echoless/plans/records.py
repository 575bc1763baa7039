"""Plans for reading, writing and transforming records."""

from pyspark.sql import DataFrame, SparkSession

from echoless.jobs.lines import load_lines, read_loaded_lines
from echoless.model import (
    CONTENT,
    LINE_HEADERS,
    LINE_ID,
    POSITION,
    RECORD,
    SOURCE_HEADERS,
    SOURCE_POSITION,
)
from echoless.operators.records import (
    decode_records,
    rename_to_source_position,
    select_key,
    with_event_id,
)
from echoless.sources.folders import Location, create_scratch_folder
from echoless.sources.tables import read_table
from echoless.sources.text import format_as_lines, export_lines
from echoless.sources.topics import TopicStore, WriteId


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the archived raw records to text, one row per partition and offset.

    Records with malformed bytes or invalid timestamps are kept.
    """
    return decode_records(read_table(spark, folder, "wire_records").distinct())


def write_records(spark: SparkSession, folder: str) -> DataFrame:
    """Append the JSON log to a topic seeded with the input log and return the new records with their offsets."""
    store = TopicStore(spark, create_scratch_folder(spark, "append"))
    store.topic("input").forward(read_table(spark, folder, "input_log"))
    topic = store.topic("input", SOURCE_HEADERS)
    start_commit = store.next_commit()
    topic.append(
        rename_to_source_position(read_table(spark, folder, "json_log")),
        SOURCE_POSITION,
    )
    return topic.read(from_commit=start_commit).select(*SOURCE_POSITION, *RECORD)


def ingest_keyed_lines(
    spark: SparkSession, folder: str, separator: str = ":"
) -> DataFrame:
    """Load the console lines into a topic. Return its records together with the ``rejected`` lines."""
    work_dir = create_scratch_folder(spark, "lines")
    topic = TopicStore(spark, work_dir / "topics").topic("input", LINE_HEADERS)
    quarantine_dir = work_dir / "quarantine"
    load_lines(
        read_table(spark, folder, "console_lines"),
        topic,
        quarantine_dir,
        WriteId("console", 0),
        separator,
    )
    return read_loaded_lines(topic, quarantine_dir).select(
        *LINE_ID, *CONTENT, "rejected"
    )


PARSED_LINES_SQL = """
SELECT file_id, line_no,
       CASE WHEN keyed AND colon > 0 THEN substr(line_text, 1, colon - 1) END AS rec_key,
       CASE WHEN NOT keyed THEN line_text WHEN colon > 0 THEN substr(line_text, colon + 1) END AS rec_value,
       read_ts AS event_ts, keyed AND colon = 0 AS rejected
FROM (SELECT *, strpos(line_text, ':') AS colon FROM console_lines)
"""


def inspect_records(
    spark: SparkSession, folder: str, export_path: Location | None = None
) -> DataFrame:
    """Export the input log as human-readable text and return the formatted line for each record."""
    log_df = read_table(spark, folder, "input_log")
    export_lines(
        log_df, export_path or create_scratch_folder(spark, "export") / "lines"
    )
    return format_as_lines(log_df)


RECORD_LINES_SQL = """
SELECT partition_no, offset_no,
       offset_no || ': {partition=' || partition_no || ', offset=' || offset_no
       || ', value=' || coalesce(rec_value, 'null') || ', key=' || coalesce(rec_key, 'null') || '}' AS line
FROM input_log
"""


def extract_event_id(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the event ID from each JSON log value, with a ``status`` that explains any missing ID."""
    return with_event_id(read_table(spark, folder, "json_log")).select(
        *POSITION, "event_id", "status"
    )


JSON_MEMBERS_SQL = """
SELECT *,
       CASE WHEN json_type(document, '$.event_id') = 'VARCHAR' THEN document ->> '$.event_id' END AS event_id,
       CASE WHEN json_type(document, '$.token') = 'VARCHAR' THEN document ->> '$.token' END AS token,
       CASE WHEN json_type(document, '$.account') = 'VARCHAR' THEN document ->> '$.account' END AS account
FROM (
    SELECT *, CASE WHEN json_valid(rec_value) AND regexp_matches(rec_value, '^\\s*[{]') THEN rec_value END AS document
    FROM json_log
)
"""

EVENT_ID_STATUS_SQL = f"""
SELECT partition_no, offset_no, event_id,
       CASE WHEN rec_value IS NULL THEN 'no_value' WHEN document IS NULL THEN 'malformed'
            WHEN event_id IS NULL THEN 'no_id' ELSE 'ok' END AS status
FROM ({JSON_MEMBERS_SQL})
"""


def key_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Re-key the stored input log, using each record's value as its key."""
    return select_key(read_table(spark, folder, "input_log")).select(*RECORD)


KEYED_BY_VALUE_SQL = "SELECT partition_no, offset_no, rec_value AS rec_key, rec_value, event_ts FROM input_log"
