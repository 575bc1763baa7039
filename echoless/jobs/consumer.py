"""Consumer groups that read a topic and track their committed offsets."""

import threading
from collections.abc import Callable
from urllib.parse import quote, unquote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.functions.time import SECOND_MS
from echoless.operators.positions import GROUP_PARTITION, current_positions
from echoless.operators.running import with_running_aggregates
from echoless.sources.folders import Folder, Location, read_folders
from echoless.sources.keyed_table import KeyedTable
from echoless.sources.tables import ParquetSource
from echoless.sources.topics import Topic, WriteId

POSITIONS_SCHEMA = (
    "group_name string, partition_no int, next_offset bigint, commit_no bigint"
)


class PositionTable(KeyedTable):
    """Stores the next offset to read for each consumer group and partition of a topic."""

    def __init__(self, spark: SparkSession, path: Location):
        super().__init__(spark, path, POSITIONS_SCHEMA, current_positions)
        self.intents = Folder(spark, str(path)) / "intents"

    def move(self, positions: DataFrame, write_id: str | WriteId) -> None:
        """Commit each row's ``next_offset``, even if it moves backwards. Other groups and partitions are unchanged."""
        last_commit_no = self.read().selectExpr("coalesce(max(commit_no), -1)").scalar()
        self.upsert(
            positions.select(
                *GROUP_PARTITION, "next_offset", (last_commit_no + 1).alias("commit_no")
            ),
            write_id,
        )


class ConsumerGroup:
    """Delivers a topic's records to a folder under ``deliveries_path``, exactly once unless the group is rewound.

    Each poll records its output path in a write-ahead intent stored with the offsets, writes the batch, and commits
    the offsets read back from that output. If it is interrupted before the commit, the next poll completes the commit
    before fetching more records, even if it uses a different output folder. Empty polls write nothing.
    """

    def __init__(
        self,
        name: str,
        topic: Topic | ParquetSource,
        positions: PositionTable,
        deliveries_path: Location,
    ):
        self.name = name
        self.topic = topic
        self.positions = positions
        self._label = f"group-{quote(name, safe='')}"
        self._deliveries = Folder(positions.spark, str(deliveries_path)) / self._label

    def poll(self) -> DataFrame:
        """Deliver and return records at or after the committed offsets. Partitions without one are read in full."""
        records_df = self.topic.read()
        for intent in (self.positions.intents / self._label).children():
            self._save_positions(intent, records_df)
        committed_offsets = self.saved_positions().collect()
        is_unread = ~F.col("partition_no").isin(
            [partition for partition, _ in committed_offsets]
        )
        for partition, offset in committed_offsets:
            is_unread |= F.expr(f"partition_no = {partition} AND offset_no >= {offset}")
        if records_df.filter(is_unread).isEmpty():
            return self._read([], records_df)
        output_folder = (
            self._deliveries
            / f"poll={max(self._deliveries.numbers('poll'), default=-1) + 1}"
        )
        metadata = {
            "delivery": output_folder.uri(),
            "save": self.positions.next_write(self._label).batch,
        }
        intent = (
            self.positions.intents
            / self._label
            / uuid5(NAMESPACE_URL, str(metadata)).hex
        )
        intent.publish(None, metadata)
        output_folder.publish(records_df.filter(is_unread), metadata)
        self._save_positions(intent, records_df)
        return self._read([output_folder], records_df)

    def follow(
        self,
        stop_event: threading.Event,
        interval_ms: int,
        on_idle: Callable[[], None] = lambda: None,
    ) -> None:
        """Poll until ``stop_event`` is set, calling ``on_idle`` after each empty poll."""
        while not stop_event.is_set():
            if self.poll().isEmpty():
                on_idle()
            stop_event.wait(interval_ms / SECOND_MS)

    def delivered(self) -> DataFrame:
        """Return all records delivered so far."""
        return self._read(self._deliveries.children(), self.topic.read())

    def history(self) -> DataFrame:
        """Return all delivered records with ``delivery_no``, a 1-based sequence number within each partition."""
        records_df = self.topic.read()
        schema = f"{records_df.schema.toDDL()}, poll bigint"
        polls_df = read_folders(
            self.positions.spark,
            self._deliveries.children(),
            schema,
            base=self._deliveries,
        )
        numbered_df = with_running_aggregates(
            polls_df, ["partition_no"], ["poll", "offset_no"], _before=("sum", F.lit(1))
        )
        return numbered_df.select(
            *records_df.columns, (F.col("_before") + 1).alias("delivery_no")
        )

    def with_saved_offset(self, records_df: DataFrame) -> DataFrame:
        """Add ``saved_offset``, the group's committed offset for each record's partition."""
        offsets_by_partition = (
            self.saved_positions()
            .select(F.map_from_entries(F.collect_list(F.struct("*"))))
            .scalar()
        )
        return records_df.withColumn(
            "saved_offset", offsets_by_partition[F.col("partition_no")]
        )

    def saved_positions(self) -> DataFrame:
        """Return the group's committed ``next_offset`` for each partition it has read."""
        return (
            self.positions.read()
            .filter(F.col("group_name") == self.name)
            .select("partition_no", "next_offset")
        )

    def _save_positions(self, intent: Folder, template_df: DataFrame) -> None:
        metadata = intent.note()
        output_folder = Folder(self.positions.spark, unquote(metadata["delivery"]))
        if output_folder.exists() and output_folder.note() == metadata:
            by_partition = self._read([output_folder], template_df).groupBy(
                F.lit(self.name).alias("group_name"), "partition_no"
            )
            write_id = WriteId(self._label, metadata["save"])
            self.positions.move(
                by_partition.agg(F.expr("max(offset_no) + 1 AS next_offset")), write_id
            )
            intent.discard_if_own()

    def _read(self, folders: list[Folder], template_df: DataFrame) -> DataFrame:
        return read_folders(self.positions.spark, folders, template_df.schema)
