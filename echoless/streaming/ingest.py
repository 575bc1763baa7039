"""Streaming ingestion of raw bytes and text lines, with a quarantine for invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.jobs.lines import load_lines
from echoless.operators.records import WIRE_POSITION, decode_records, with_wire_status
from echoless.operators.skew import prefilter_by_hash
from echoless.sources.folders import Folder, Location, read_folders
from echoless.sources.tables import SCHEMAS
from echoless.sources.text import TextSource, number_lines
from echoless.sources.topics import Source, Topic
from echoless.streaming.job import MicroBatch, StreamJob
from echoless.streaming.marks import HighWaterMarks, get_offset_ranges

LANDED_SCHEMA = "topic string, partition_no int, offset_no bigint, rec_key string, rec_value string, event_ts timestamp"
QUARANTINE_SCHEMA = f"{SCHEMAS['wire_records']}, status string"


class WireIngestJob(StreamJob):
    """Decodes raw records into a landing table and quarantines invalid ones with their raw bytes and status.

    Each (topic, partition, offset) is ingested once, no matter when it is fetched again: the two tables serve as
    the deduplication state. Each batch looks back only as far as its minimum offsets require.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_path: Location,
        source: Source,
        table_path: Location,
        quarantine_path: Location,
    ):
        super().__init__(spark, state_path)
        self.source = source
        self._table = Folder(spark, str(table_path))
        self._quarantine = Folder(spark, str(quarantine_path))
        self._marks = HighWaterMarks(self._table / "_marks")

    def stream(self) -> DataFrame:
        return self.source.stream()

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        fetched_df = batch.keep(with_wire_status(batch_df.distinct()))
        new_df = batch.keep(self._not_landed(fetched_df, batch))
        (self._table / batch.label).publish(
            decode_records(new_df.filter("status = 'ok'"))
        )
        (self._quarantine / batch.label).publish(new_df.filter("status <> 'ok'"))

    def records(self) -> DataFrame:
        """Return the valid records ingested so far."""
        return read_folders(self.spark, self._table.children(), LANDED_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the records quarantined so far."""
        return read_folders(self.spark, self._quarantine.children(), QUARANTINE_SCHEMA)

    def _not_landed(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        offset_ranges = get_offset_ranges(df)
        labels = self._marks.announce(batch.label, offset_ranges)
        candidate_dirs = (
            table / label
            for table in (self._table, self._quarantine)
            for label in labels
        )
        existing_dirs = [folder for folder in candidate_dirs if folder.exists()]
        if not existing_dirs:
            return df
        existing_df = read_folders(
            df.sparkSession, existing_dirs, df.select(*WIRE_POSITION).schema
        )
        min_offset = min(r.lowest for r in offset_ranges)
        n_rows = sum(r.n_rows for r in offset_ranges)
        position_hash = F.xxhash64(*WIRE_POSITION)
        existing_df = prefilter_by_hash(
            existing_df.filter(F.col("offset_no") >= min_offset),
            position_hash,
            df.select(position_hash),
            n_rows,
        )
        return df.join(existing_df, list(WIRE_POSITION), "left_anti")


class LineIngestJob(StreamJob):
    """Appends a stream of text lines to ``topic`` as records, and quarantines keyed lines without the separator."""

    def __init__(
        self,
        spark: SparkSession,
        state_path: Location,
        source: Source,
        topic: Topic,
        quarantine_path: Location,
        separator: str = ":",
    ):
        super().__init__(spark, state_path)
        self.source = source
        self.topic = topic
        self.quarantine_path = quarantine_path
        self.separator = separator

    def stream(self) -> DataFrame:
        return self.source.stream()

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        load_lines(
            batch_df, self.topic, self.quarantine_path, batch.write_id, self.separator
        )


class TextIngestJob(LineIngestJob):
    """Ingests each text file in a folder once. Lines have no key unless ``keyed`` is set."""

    def __init__(
        self,
        spark: SparkSession,
        state_path: Location,
        folder: Location,
        topic: Topic,
        quarantine_path: Location,
        separator: str = ":",
        keyed: bool = True,
    ):
        super().__init__(
            spark,
            state_path,
            TextSource(spark, folder),
            topic,
            quarantine_path,
            separator,
        )
        self.keyed = keyed

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        super().process(number_lines(batch_df, self.keyed, batch.store), batch)
