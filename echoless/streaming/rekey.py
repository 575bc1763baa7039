"""Streaming jobs that forward or re-key records to other topics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from echoless.model import SOURCE_POSITION
from echoless.operators.records import (
    Extractor,
    rename_to_source_position,
    select_key,
    with_extracted_column,
)
from echoless.operators.rule import DedupRule
from echoless.sources.folders import Location
from echoless.sources.topics import Source, Topic
from echoless.streaming.dedup import flag_batch_duplicates
from echoless.streaming.job import DEFAULT_INTERVAL, MicroBatch, TopicJob, fan_out


class ForwardJob(TopicJob):
    """Copies a stream to each of ``outputs``, reading it once."""

    def __init__(
        self,
        spark: SparkSession,
        state_path: Location,
        source: Source,
        outputs: Sequence[Topic],
    ):
        super().__init__(spark, state_path, outputs)
        self.source = self.paced(source)

    def stream(self) -> DataFrame:
        return self.source.stream()

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        fan_out(batch.keep(df) if len(self.outputs) > 1 else df, self.outputs, batch)


class RepartitionJob(TopicJob):
    """Re-keys each record and appends it to the new key's partition of ``output``, preserving source order.

    If ``dedup`` is set, records are deduplicated first, by ``event_id`` if provided. Every occurrence is written to a
    changelog, and retained records keep their ID if ``output`` has an ``event_id`` header. Both the ID and the new key
    are extracted from the original record.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_path: Location,
        source: Source,
        output: Topic,
        key: Extractor,
        dedup: DedupRule | None = None,
        event_id: Extractor | None = None,
    ):
        super().__init__(spark, state_path, [output])
        self.source = self.paced(source)
        self.output = output
        self.key = key
        self.dedup = dedup
        self.event_id = event_id

    def stream(self) -> DataFrame:
        return self.source.stream()

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        if self.dedup:
            df = with_extracted_column(
                df,
                "event_id",
                self.dedup.event_id if self.event_id is None else self.event_id,
            )
            rule = replace(self.dedup, event_id="event_id")
            df = flag_batch_duplicates(
                df, rule, self.state / "changelog", batch, keep_expired=True
            ).filter("NOT is_duplicate")
        self.output.append(
            rename_to_source_position(select_key(df, self.key)),
            SOURCE_POSITION,
            batch.write_id,
        )


class RekeyJob:
    """Re-keys a stream into the intermediate topic ``through``, then forwards it to ``output``.

    The two stages are separate queries, each with its own checkpoint. If the topics have ``SOURCE_HEADERS``, every
    record carries its source position. If ``dedup`` is set, records are first deduplicated by ``event_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_path: Location,
        source: Source,
        through: Topic,
        output: Topic,
        key: Extractor = "rec_value",
        dedup: DedupRule | None = None,
        event_id: Extractor | None = None,
    ):
        self.stages = (
            RepartitionJob(
                spark, f"{state_path}/rekey", source, through, key, dedup, event_id
            ),
            ForwardJob(spark, f"{state_path}/forward", through, [output]),
        )

    def reset(self) -> None:
        """Reset both stages to the earliest offset, so the output contains each input record once after a rerun."""
        for stage in self.stages:
            stage.reset()

    def start(self, interval: str = DEFAULT_INTERVAL) -> list[StreamingQuery]:
        """Start both stages and return their queries, which run until stopped."""
        return [stage.start(interval) for stage in self.stages]

    def run_available(self) -> None:
        """Run all currently available input through both stages."""
        for stage in self.stages:
            stage.run_available()
