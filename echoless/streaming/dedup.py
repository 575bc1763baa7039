"""Streaming deduplication."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from echoless.operators.dedup import (
    get_latest_observations,
    flag_duplicates,
    get_lookup_bounds,
    filter_retained_observations,
    to_observations,
    prune_observations,
)
from echoless.operators.records import Extractor, with_extracted_column
from echoless.operators.rule import PARTITION_RULE, DedupRule
from echoless.sources.folders import Folder, Location
from echoless.sources.topics import Source, Topic
from echoless.streaming.job import MicroBatch, TopicJob, fan_out
from echoless.streaming.ledger import StateLayout, StateStore


def flag_batch_duplicates(
    records: DataFrame,
    rule: DedupRule,
    changelog: Folder,
    batch: MicroBatch,
    keep_expired: bool = False,
) -> DataFrame:
    """Add ``is_duplicate`` to a micro-batch using the observations in ``changelog``, and save its own there."""
    records = batch.keep(records)
    observations_df = to_observations(records, rule)
    layout = StateLayout(
        observations_df.schema,
        age=rule.arrival_time or rule.time,
        time=rule.time,
        scope=rule.scope,
    )
    store = StateStore(changelog, batch, layout, keep_expired)
    lookback = get_lookup_bounds(records, rule) if batch.number else None
    history_df = store.recall(
        lambda df: filter_retained_observations(df, rule), lookback
    )
    store.record(
        observations_df
        if keep_expired
        else filter_retained_observations(observations_df, rule)
    )
    if history_df is not None:
        history_df = batch.store(prune_observations(history_df, lookback, rule))
    if rule.has_clock and store.outline is not None:
        latest_df = batch.keep(get_latest_observations(store.outline, rule))
        history_df = (
            latest_df if history_df is None else history_df.unionByName(latest_df)
        )
    flagged_df = flag_duplicates(records, rule, history_df, batch)
    return flagged_df if rule.retention_ms is not None else batch.keep(flagged_df)


class DedupJob(TopicJob):
    """Forwards non-duplicate records to each of ``outputs`` in the micro-batch in which they arrive.

    Earlier micro-batches count as earlier arrivals. Records are never dropped just for being late. With
    ``keep_changelog``, all observations are retained; otherwise, expired ones are skipped on write or deleted.
    ``event_id`` overrides the rule's event ID column, and may also be an expression or a field of the JSON value.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_path: Location,
        source: Source,
        outputs: Sequence[Topic],
        rule: DedupRule = PARTITION_RULE,
        keep_changelog: bool = True,
        event_id: Extractor | None = None,
    ):
        super().__init__(spark, state_path, outputs)
        self.source = self.paced(source)
        self.keep_changelog = keep_changelog
        self.event_id = event_id
        self.rule = rule if event_id is None else replace(rule, event_id="extracted_id")

    def stream(self) -> DataFrame:
        records = self.source.stream()
        return (
            records
            if self.event_id is None
            else with_extracted_column(records, self.rule.event_id, self.event_id)
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        flagged_df = flag_batch_duplicates(
            batch_df, self.rule, self.state / "changelog", batch, self.keep_changelog
        )
        fan_out(flagged_df.filter("NOT is_duplicate"), self.outputs, batch)

    def changelog(self) -> DataFrame:
        """Return the stored observations, including those of dropped duplicates, with their micro-batch IDs."""
        return self.spark.read.parquet((self.state / "changelog").path)
