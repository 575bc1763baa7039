"""Load text lines into a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.model import LINE_HEADERS, LINE_ID, LINE_ORDER
from echoless.operators.records import parse_lines
from echoless.sources.folders import Folder, Location, read_folders
from echoless.sources.topics import Topic, WriteId

REJECTED_SCHEMA = f"{LINE_HEADERS}, line_text string, event_ts timestamp"


def load_lines(
    lines_df: DataFrame,
    topic: Topic,
    quarantine_path: Location,
    write_id: WriteId,
    separator: str = ":",
) -> None:
    """Append lines to ``topic`` in the order they were read, and quarantine keyed lines without the separator."""
    parsed_df = parse_lines(lines_df, separator)
    quarantine = (
        Folder(lines_df.sparkSession, str(quarantine_path))
        / f"{write_id.writer}-{write_id.batch}"
    )
    quarantine.publish(
        parsed_df.filter("rejected").select(*LINE_ID, "line_text", "event_ts")
    )
    topic.append(parsed_df.filter("NOT rejected"), LINE_ORDER, write_id)


def read_rejected_lines(spark: SparkSession, quarantine_path: Location) -> DataFrame:
    """Read the quarantined lines, including their raw text."""
    return read_folders(
        spark, Folder(spark, str(quarantine_path)).children(), REJECTED_SCHEMA
    )


def read_loaded_lines(topic: Topic, quarantine_path: Location) -> DataFrame:
    """Return the union of the topic's records and the quarantined lines, with a ``rejected`` flag."""
    accepted_df = topic.read().withColumn("rejected", F.lit(False))
    rejected_df = read_rejected_lines(
        accepted_df.sparkSession, quarantine_path
    ).withColumn("rejected", F.lit(True))
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)
