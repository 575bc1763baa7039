"""Parquet-backed topic storage.

A ``TopicStore`` is a folder of numbered commits, ``commit=N/topic_dir=NAME/*.parquet``. Each commit is published by
one atomic rename, even if it spans topics. The latest commit's metadata holds all the state readers and writers need:

* ``writers``: each writer's last committed batch, which makes writes idempotent;
* ``last_writers``: each topic's last writer, so that a change of writer triggers a check for offset conflicts;
* ``starts``: the first visible commit of each truncated topic;
* ``ends``: each topic's end offsets (the next to be assigned) as of just before commit ``ends_at``.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from echoless.functions.text import decode_text, encode_text, partition_for_key
from echoless.model import CONTENT, POSITION, TOPIC_PARTITIONS
from echoless.operators.running import with_running_aggregates
from echoless.sources.cache import CacheScope
from echoless.sources.folders import (
    Folder,
    Location,
    find_first_missing_number,
    read_folders,
)
from echoless.sources.tables import MAX_FILE_AGE, escape_glob

STORED_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, key_bytes binary, value_bytes binary, event_ts timestamp, "
    "arrived_ts timestamp"
)
# Characters stripped from a topic name to form its folder name.
_UNSAFE_CHARS_PATTERN = r"[^A-Za-z0-9._-]"
_COMMIT_NUMBER_FORMAT = "{:010d}"


class WriteId(NamedTuple):
    """Idempotency key for a write. Each writer's batch numbers must be increasing."""

    writer: str
    batch: int


class Source(Protocol):
    """An input for a streaming job."""

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of all rows, starting from the earliest."""


class Topic(Source, Protocol):
    """A log of records, backed by files or a message broker."""

    def read(self) -> DataFrame:
        """Return the currently committed records."""

    def append(
        self, records: DataFrame, order: Sequence[str], write_id: WriteId | None = None
    ) -> None:
        """Append records, partitioning them by key and assigning new offsets in ``order``."""

    def forward(self, records: DataFrame, write_id: WriteId | None = None) -> None:
        """Write records from another topic, preserving their source partitions."""

    def truncate(self) -> None:
        """Hide all existing records from readers that start after this call."""


class ConcurrentWriteError(RuntimeError):
    """Another writer modified a topic between planning a write and committing it. Nothing was written."""


class PositionError(ValueError):
    """Forwarded offsets are not greater than those another writer committed to the topic. Nothing was written."""


def header_names(headers: str) -> list[str]:
    """Return the column names in a header DDL schema, which may be empty."""
    return _parse_header_schema(headers).names


def _parse_header_schema(headers: str) -> StructType:
    return StructType.fromDDL(headers) if headers else StructType()


class TopicStore:
    """Stores multiple topics in one folder. Jobs may append concurrently, but only one may forward to each topic.

    ``headers`` arguments give the DDL schema of any additional record columns, such as "file_id bigint".
    """

    def __init__(
        self, spark: SparkSession, path: Location, partitions: int = TOPIC_PARTITIONS
    ):
        self.spark = spark
        self.folder = Folder(spark, str(path))
        self.partitions = partitions

    def topic(self, name: str, headers: str = "") -> FolderTopic:
        return FolderTopic(self, name, headers)

    def next_commit(self) -> int:
        """Return the next commit number."""
        return find_first_missing_number(self._commit_folder)

    def read(
        self,
        headers: str = "",
        topic: str | None = None,
        from_commit: int = 0,
        before_commit: int | None = None,
    ) -> DataFrame:
        """Read the committed records of one topic or all topics, including a ``topic`` column."""
        end_commit = self.next_commit() if before_commit is None else before_commit
        start_commits = self._note_before(end_commit)["starts"]
        commits = [
            self._commit_folder(n)
            for n in range(max(from_commit, start_commits.get(topic, 0)), end_commit)
        ]
        stored_df = read_folders(
            self.spark,
            commits,
            _schema_with_partition_columns(headers),
            base=self.folder,
        )
        return _decode(stored_df, headers, topic, start_commits)

    def has_several_commits(self, topic: str, from_commit: int) -> bool:
        """Return whether multiple commits from ``from_commit`` onward contain the topic, without opening data files."""
        dirs = (
            commit / f"topic_dir={_folder_name(topic)}"
            for commit in self._visible_commits(topic, from_commit)
        )
        return len(list(islice(filter(Folder.exists, dirs), 2))) == 2

    def commit_sizes(self, topic: str, from_commit: int) -> list[tuple[int, int]]:
        """Return (commit number, record count) for the topic's non-empty commits from ``from_commit`` onward."""
        commits = self._visible_commits(topic, from_commit)
        stored_df = _filter_by_topic(
            read_folders(
                self.spark,
                commits,
                _schema_with_partition_columns(""),
                base=self.folder,
            ),
            topic,
        )
        return sorted(map(tuple, stored_df.groupBy("commit").count().collect()))

    def stream(
        self, topic: str, headers: str = "", before_commit: int | None = None
    ) -> DataFrame:
        """Read a topic as a stream. Each micro-batch contains whole commits, in order."""
        self.folder.make()
        reader = self.spark.readStream.schema(
            _schema_with_partition_columns(headers)
        ).option("basePath", self.folder.path)
        reader = reader.option("maxFileAge", MAX_FILE_AGE)
        pattern = "*" if before_commit is None else _glob_commits_before(before_commit)
        stored_df = reader.parquet(
            f"{escape_glob(self.folder.path)}/commit={pattern}/topic_dir={_folder_name(topic)}"
        )
        return _decode(
            stored_df, headers, topic, self._note_before(self.next_commit())["starts"]
        )

    def append(
        self,
        topic: str | None,
        records: DataFrame,
        order: Sequence[str],
        headers: str = "",
        write_id: WriteId | None = None,
        planned_at: int | None = None,
    ) -> None:
        """Append records to ``topic`` in a single commit. If it is None, route them by their ``topic`` column.

        Records with the same key go to the same partition and get contiguous offsets in ``order``. If the records
        were selected based on a read of the store, ``planned_at`` is the value of ``next_commit`` before that read.
        Empty input creates no commit.
        """
        base_commit = self.next_commit() if planned_at is None else planned_at
        if _is_committed(self._note_before(base_commit), write_id):
            return
        if topic is not None:
            records = records.withColumn("topic", F.lit(topic))
        ends = self._end_offsets(base_commit)
        columns = dict.fromkeys(("topic", *CONTENT, *order, *header_names(headers)))
        partition = partition_for_key("rec_key", self.partitions, F.xxhash64(*order))
        with CacheScope() as cache, self.folder.draft() as staging_dir:
            partitioned_df = cache.keep(
                records.select(*columns, partition.alias("_partition"))
            )
            n_records = partitioned_df.count()
            if n_records == 0:
                return
            ranked_df = with_running_aggregates(
                partitioned_df,
                ["_partition", "topic"],
                order,
                n_records,
                _rank=("sum", F.lit(1)),
            )
            output_df = ranked_df.withColumns(
                {
                    "partition_no": F.col("_partition"),
                    "offset_no": _end_offset(ends) + F.col("_rank"),
                    "arrived_ts": F.current_timestamp(),
                }
            )
            _write_staged_records(output_df, headers, topic, staging_dir)
            self._commit(staging_dir, base_commit, write_id, ends=ends)

    def forward(
        self,
        topic: str,
        records: DataFrame,
        headers: str = "",
        write_id: WriteId | None = None,
    ) -> None:
        """Write records to a topic with their existing partitions and offsets, which requires no shuffle.

        After a change of writer, offsets must exceed those already in each partition, or consumers would miss them.
        """
        base_commit = self.next_commit()
        metadata = self._note_before(base_commit)
        if not _is_committed(metadata, write_id):
            with self.folder.draft() as staging_dir:
                _write_staged_records(
                    records.withColumn("topic", F.lit(topic)),
                    headers,
                    topic,
                    staging_dir,
                )
                last_writers = [
                    metadata["last_writers"][name]
                    for name in staging_dir.names()
                    if name in metadata["last_writers"]
                ]
                if any(
                    write_id is None or writer != write_id.writer
                    for writer in last_writers
                ):
                    self._check_positions(topic, staging_dir, base_commit)
                self._commit(staging_dir, base_commit, write_id)

    def truncate(self, topic: str) -> None:
        """Logically delete a topic's existing records. Files are not removed, and append offsets are not reset."""
        with self.folder.draft() as staging_dir:
            self._commit(staging_dir, self.next_commit(), truncated=topic)

    def _commit(
        self,
        staging_dir: Folder,
        base_commit: int,
        write_id: WriteId | None = None,
        ends: dict[str, list[int]] | None = None,
        truncated: str | None = None,
    ) -> None:
        """Commit staged files at the first free number from ``base_commit``, unless an intervening commit conflicts."""
        commit_no = base_commit
        while not _is_committed(metadata := self._note_before(commit_no), write_id):
            if commit_no > base_commit and set(staging_dir.names()) & set(
                self._commit_folder(commit_no - 1).names()
            ):
                raise ConcurrentWriteError(
                    f"commit {commit_no - 1} of {self.folder} wrote to the same topic"
                )
            if ends is not None:
                metadata.update(ends=ends, ends_at=base_commit)
            if truncated is not None:
                metadata["starts"][truncated] = commit_no
            if write_id:
                metadata["writers"][write_id.writer] = write_id.batch
            metadata["last_writers"].update(
                dict.fromkeys(staging_dir.names(), write_id and write_id.writer)
            )
            staging_dir.write_note(metadata)
            if staging_dir.rename_to(self._commit_folder(commit_no)):
                return
            commit_no += 1

    def _check_positions(
        self, topic: str, staging_dir: Folder, base_commit: int
    ) -> None:
        max_offsets_df = (
            self.read(topic=topic, before_commit=base_commit)
            .groupBy("partition_no")
            .agg(F.max("offset_no").alias("last"))
        )
        staged_df = read_folders(self.spark, [staging_dir], STORED_SCHEMA)
        min_offsets_df = staged_df.groupBy("partition_no").agg(
            F.min("offset_no").alias("first")
        )
        if (
            conflict := min_offsets_df.join(max_offsets_df, "partition_no")
            .filter("first <= last")
            .first()
        ):
            raise PositionError(
                f"partition {conflict.partition_no} of {topic} has reached offset {conflict.last} already"
            )

    def _end_offsets(self, base_commit: int) -> dict[str, list[int]]:
        """Return each topic's end offsets, scanning only the commits since they were last saved in the metadata."""
        metadata = self._note_before(base_commit)
        ends = metadata["ends"]
        unscanned_commits = [
            self._commit_folder(n) for n in range(metadata["ends_at"], base_commit)
        ]
        if unscanned_commits:
            stored_df = read_folders(
                self.spark,
                unscanned_commits,
                _schema_with_partition_columns(""),
                base=self.folder,
            )
            valid_df = stored_df.filter(
                F.col("partition_no").between(0, self.partitions - 1)
            )
            for topic, partition, max_offset in (
                valid_df.groupBy("topic", "partition_no").max("offset_no").collect()
            ):
                offsets = ends.setdefault(topic, [0] * self.partitions)
                offsets[partition] = max(offsets[partition], max_offset + 1)
        if any(len(offsets) != self.partitions for offsets in ends.values()):
            raise ValueError(
                f"the topics in {self.folder.path} do not have {self.partitions} partitions"
            )
        return ends

    def _note_before(self, commit_no: int) -> dict:
        if commit_no == 0:
            return {
                "writers": {},
                "last_writers": {},
                "starts": {},
                "ends": {},
                "ends_at": 0,
            }
        return self._commit_folder(commit_no - 1).note()

    def _visible_commits(self, topic: str, from_commit: int) -> list[Folder]:
        end_commit = self.next_commit()
        start_commit = max(
            from_commit, self._note_before(end_commit)["starts"].get(topic, 0)
        )
        return [self._commit_folder(n) for n in range(start_commit, end_commit)]

    def _commit_folder(self, commit_no: int) -> Folder:
        return self.folder / f"commit={_COMMIT_NUMBER_FORMAT.format(commit_no)}"


@dataclass(frozen=True)
class FolderTopic:
    """A single topic in a ``TopicStore``. Forwarding preserves both partitions and offsets."""

    store: TopicStore
    name: str
    headers: str = ""

    def read(self, from_commit: int = 0) -> DataFrame:
        return self.store.read(self.headers, self.name, from_commit).drop("topic")

    def read_new(self, seen_commits: Collection[int]) -> tuple[DataFrame, list[int]]:
        """Return the records committed after ``seen_commits`` and, if there are any, the latest commit number."""
        end_commit = self.store.next_commit()
        records = self.store.read(
            self.headers, self.name, max(seen_commits, default=-1) + 1, end_commit
        ).drop("topic")
        return records, [] if records.isEmpty() else [end_commit - 1]

    def stream(self, before_commit: int | None = None) -> DataFrame:
        return self.store.stream(self.name, self.headers, before_commit).drop("topic")

    def append(
        self, records: DataFrame, order: Sequence[str], write_id: WriteId | None = None
    ) -> None:
        """Append records, retrying on a write conflict with new offsets that follow the other writer's."""
        while True:
            with suppress(ConcurrentWriteError):
                return self.store.append(
                    self.name, records, order, self.headers, write_id
                )

    def forward(self, records: DataFrame, write_id: WriteId | None = None) -> None:
        self.store.forward(self.name, records, self.headers, write_id)

    def truncate(self) -> None:
        self.store.truncate(self.name)


def _is_committed(metadata: dict, write_id: WriteId | None) -> bool:
    return (
        write_id is not None
        and metadata["writers"].get(write_id.writer, -1) >= write_id.batch
    )


def _end_offset(ends: dict[str, list[int]]) -> Column:
    """Return the end offset for each row's ``topic`` and ``_partition``."""
    if not ends:
        return F.lit(0)
    offsets_by_topic = F.map_from_arrays(F.lit(list(ends)), F.lit(list(ends.values())))
    return F.coalesce(
        F.get(F.try_element_at(offsets_by_topic, F.col("topic")), "_partition"),
        F.lit(0),
    )


def _folder_name(topic: str) -> str:
    return re.sub(_UNSAFE_CHARS_PATTERN, "", topic)[:100] or "-"


def _glob_commits_before(end_commit: int) -> str:
    """Build a glob for commit numbers below ``end_commit`` by matching a shared prefix followed by a lower digit."""
    digits = _COMMIT_NUMBER_FORMAT.format(end_commit)
    patterns = (
        f"{digits[:index]}[0-{int(digit) - 1}]*"
        for index, digit in enumerate(digits)
        if digit != "0"
    )
    return f"{{{','.join(patterns)}}}"


def _filter_by_topic(stored_df: DataFrame, topic: str) -> DataFrame:
    return stored_df.filter(
        (F.col("topic_dir") == _folder_name(topic)) & (F.col("topic") == topic)
    )


def _schema_with_partition_columns(headers: str) -> str:
    return ", ".join(
        filter(None, (STORED_SCHEMA, headers, "commit bigint, topic_dir string"))
    )


def _write_staged_records(
    records: DataFrame, headers: str, target_topic: str | None, staging_dir: Folder
) -> None:
    encoded_df = records.select(
        "topic",
        *POSITION,
        encode_text("rec_key").alias("key_bytes"),
        encode_text("rec_value").alias("value_bytes"),
        "event_ts",
        "arrived_ts",
        *(
            F.col(field.name).cast(field.dataType)
            for field in _parse_header_schema(headers)
        ),
    )
    if target_topic is not None:
        # Avoid partitionBy, which sorts the rows even when the partition column is constant.
        encoded_df.write.parquet(
            (staging_dir / f"topic_dir={_folder_name(target_topic)}").path
        )
    else:
        folder_name = F.expr(
            f"coalesce(nullif(left(regexp_replace(topic, '{_UNSAFE_CHARS_PATTERN}', ''), 100), ''), '-')"
        )
        encoded_df.withColumn("topic_dir", folder_name).write.partitionBy(
            "topic_dir"
        ).parquet(staging_dir.path)


def _decode(
    stored_df: DataFrame, headers: str, topic: str | None, start_commits: dict[str, int]
) -> DataFrame:
    if topic is not None:
        stored_df = _filter_by_topic(stored_df, topic)
    for name, start_commit in start_commits.items():
        if topic in (None, name):
            is_visible = F.col("commit") >= start_commit
            stored_df = stored_df.filter(
                is_visible if topic == name else is_visible | (F.col("topic") != name)
            )
    return stored_df.select(
        "topic",
        *POSITION,
        decode_text("key_bytes").alias("rec_key"),
        decode_text("value_bytes").alias("rec_value"),
        "event_ts",
        "arrived_ts",
        *header_names(headers),
    )
