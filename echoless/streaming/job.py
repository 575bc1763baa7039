"""Base classes for streaming jobs.

A job is a single Structured Streaming query whose micro-batches use the same operators as batch data. Spark's
checkpoint determines the rows in each micro-batch, and every write has an idempotency key derived from its
micro-batch. An interrupted micro-batch is therefore replayed with the same result and no duplicate writes.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from echoless.session import MICRO_BATCH_SETTINGS
from echoless.sources.cache import CacheScope
from echoless.sources.folders import Folder, Location
from echoless.sources.topics import FolderTopic, Source, Topic, WriteId
from echoless.streaming.backlog import BoundedTopicSource

DEFAULT_INTERVAL = "10 seconds"


class MicroBatch(CacheScope):
    """Context for a micro-batch, holding its write ID and the DataFrames cached until it ends."""

    def __init__(self, run_id: str, batch_id: int):
        super().__init__()
        self.number = batch_id
        self.write_id = WriteId(run_id, batch_id)
        self.label = f"{run_id}-{batch_id}"

    def write_id_for(self, sink: str) -> WriteId:
        """Return a sink-specific write ID, for batches that write to multiple sinks."""
        return WriteId(f"{self.write_id.writer}/{sink}", self.number)


class StreamJob(ABC):
    """A streaming job that checkpoints its progress and state in ``state_path`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, state_path: Location):
        self.spark = spark
        self._runs = Folder(spark, str(state_path))
        self._paced: list[BoundedTopicSource] = []
        self._enter_run(max(self._runs.numbers("run"), default=0))

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the job's input stream."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def paced(self, source: Source) -> Source:
        """Wrap a folder topic to read its backlog in steps of ``rowsPerBatch``. Return other sources unchanged."""
        if not isinstance(source, FolderTopic):
            return source
        self._paced.append(BoundedTopicSource(source))
        return self._paced[-1]

    def start(self, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
        """Process all but the last step of any backlog, then start and return a query that runs until stopped."""
        self._catch_up()
        return self._start(processingTime=interval)

    def run_available(self) -> None:
        """Process all currently available input, then return."""
        self._catch_up()
        self._run_once()

    def _catch_up(self) -> None:
        progress_dirs = {
            source: self.state / f"backlog={index}"
            for index, source in enumerate(self._paced)
        }
        try:
            for boundaries in zip_longest(
                *(source.stops(folder) for source, folder in progress_dirs.items())
            ):
                for source, boundary in zip(progress_dirs, boundaries):
                    source.before_commit = boundary
                self._run_once()
                for source, folder in progress_dirs.items():
                    source.note_step(folder)
        finally:
            for source in progress_dirs:
                source.before_commit = None

    def _run_once(self) -> None:
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = (
            self.stream().writeStream.foreachBatch(self._process).trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", (self.state / "checkpoint").path
        ).start()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        for name, value in MICRO_BATCH_SETTINGS.items():
            batch_df.sparkSession.conf.set(name, value)
        with MicroBatch(self.run_id, batch_id) as batch:
            self.process(batch_df, batch)

    def _enter_run(self, run_no: int) -> None:
        self.run_no = run_no
        self.state = self._runs / f"run={run_no}"
        self.state.publish(None, {"id": uuid.uuid4().hex})
        self.run_id = self.state.note()["id"]


class TopicJob(StreamJob):
    """A streaming job that writes to topics and can therefore be reset."""

    def __init__(
        self, spark: SparkSession, state_path: Location, outputs: Sequence[Topic]
    ):
        super().__init__(spark, state_path)
        self.outputs = outputs

    def reset(self) -> None:
        """Reset a stopped job to the earliest offset, with empty state and truncated outputs.

        The previous run's state and the input are left untouched. If a reset fails, retry it.
        """
        for topic in self.outputs:
            topic.truncate()
        self._enter_run(self.run_no + 1)


def fan_out(records: DataFrame, topics: Sequence[Topic], batch: MicroBatch) -> None:
    """Forward the same records to multiple topics. A retry after an interruption skips completed writes."""
    for index, topic in enumerate(topics):
        topic.forward(records, batch.write_id_for(f"output-{index}"))
