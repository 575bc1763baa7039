"""Windowed stream-stream join."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from echoless.functions.text import join_values
from echoless.functions.time import DAY_MS
from echoless.model import PAIR_POSITION
from echoless.operators.join import (
    DEFAULT_JOIN_WINDOW_MS,
    SIDES,
    IS_JOINABLE,
    ValueJoiner,
    to_joined_records,
    prefix_with_side,
    validate_window,
    split_sides,
    window_join,
)
from echoless.operators.records import union_with_label
from echoless.operators.rule import DedupRule
from echoless.operators.sliding import LookbackFilter
from echoless.sources.folders import Location
from echoless.sources.topics import Source, Topic
from echoless.streaming.dedup import flag_batch_duplicates
from echoless.streaming.job import MicroBatch, TopicJob
from echoless.streaming.ledger import StateLayout, StateStore

MATCHED_SCHEMA = (
    "side string, arrived_ts timestamp, left_partition int, left_offset bigint"
)


class JoinJob(TopicJob):
    """Appends each pair from a window join to ``output`` exactly once, as soon as both records have arrived.

    A record is buffered for ``wait_ms`` of arrival time, or indefinitely if that is None. It is evicted only when the
    other stream advances past that deadline, so one stream can run ahead of the other without losing matches. The
    headers of ``output`` select which joined columns are kept, such as ``left_offset`` or ``right_value``.

    With ``dedup``, each stream is deduplicated separately before the join. With ``left_outer``, a left record that
    expires without a match is appended with a null right side.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_path: Location,
        left: Source,
        right: Source,
        output: Topic,
        window_ms: int = DEFAULT_JOIN_WINDOW_MS,
        wait_ms: int | None = DAY_MS,
        joiner: ValueJoiner = join_values,
        dedup: DedupRule | None = None,
        left_outer: bool = False,
    ):
        validate_window(window_ms)
        super().__init__(spark, state_path, [output])
        self.left, self.right, self.output = self.paced(left), self.paced(right), output
        self.window_ms = window_ms
        self.wait_ms = wait_ms
        self.joiner = joiner
        self.left_outer = left_outer
        self.dedup = dedup and dedup.within("side")

    def stream(self) -> DataFrame:
        if self.is_finished():
            raise RuntimeError("this join has been finished; reset it to run it again")
        return self._both_sides()

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_df = batch.keep(batch_df)
        store = self._waiting_ledger(batch, batch_df.schema)
        # Each stream's watermark is the latest arrival time seen in that stream.
        watermarks = dict(store.facts)
        min_arrivals = {}
        arrival_ms = F.unix_millis("arrived_ts")
        for side, min_ms, max_ms in (
            batch_df.groupBy("side")
            .agg(F.min(arrival_ms), F.max(arrival_ms))
            .dropna()
            .collect()
        ):
            min_arrivals[side], watermarks[side] = min_ms, max(
                max_ms, watermarks.get(side, max_ms)
            )
        store.note_oldest(min_arrivals.get("left"))
        was_retained = self._waits(store.facts)
        is_retained = self._waits(watermarks)

        if self.dedup:
            flagged_df = flag_batch_duplicates(
                batch_df, self.dedup, self.state / "changelog", batch
            )
            batch_df = batch.store(
                flagged_df.filter("NOT is_duplicate").drop("is_duplicate")
            )
        new_df = batch_df.filter(IS_JOINABLE)
        lookback = (
            LookbackFilter(
                _with_event_ms(new_df), ["rec_key"], self.window_ms, self.window_ms
            )
            if batch.number
            else None
        )
        state_df = store.recall(lambda df: df.filter(was_retained), lookback)
        store.record(new_df.filter(is_retained), watermarks)

        candidates_df = (
            None
            if state_df is None
            else batch.store(
                lookback.narrow(_with_event_ms(state_df.filter(was_retained))).drop(
                    "_ms"
                )
            )
        )
        result_df = self._new_pairs(new_df, candidates_df)
        if self.left_outer:
            matched_df = self._answered(
                batch.keep(result_df), batch, was_retained, watermarks
            )
            expiry_candidates_df = store.live_rows(
                skip=store.not_due(self._left_cutoff(watermarks))
            )
            expired_df = new_df.unionByName(
                expiry_candidates_df.filter(was_retained)
            ).filter(~is_retained)
            result_df = result_df.unionByName(self._unanswered(expired_df, matched_df))
        self.output.append(result_df, PAIR_POSITION, batch.write_id)

    def finish(self) -> None:
        """Signal the end of both inputs: process the remaining input and expire all buffered records."""
        finished_marker = self.state / "finished"
        if not finished_marker.exists():
            self.run_available()
            finished_marker.publish(
                None,
                {
                    "batch": max((self.state / "waiting").numbers("batch"), default=-1)
                    + 1
                },
            )
        if not self.left_outer:
            return
        with MicroBatch(self.run_id, finished_marker.note()["batch"]) as final_batch:
            store = self._waiting_ledger(final_batch, self._both_sides().schema)
            buffered_df = store.live_rows()
            matched_df = self._answered_ledger(final_batch).live_rows()
            unmatched_df = self._unanswered(
                buffered_df.filter(self._waits(store.facts)), matched_df
            )
            self.output.append(unmatched_df, PAIR_POSITION, final_batch.write_id)

    def is_finished(self) -> bool:
        """Return whether ``finish`` has been called. An interrupted ``finish`` is safe to retry."""
        return (self.state / "finished").exists()

    def _both_sides(self) -> DataFrame:
        return union_with_label(
            "side", left=self.left.stream(), right=self.right.stream()
        )

    def _waiting_ledger(self, batch: MicroBatch, schema: StructType) -> StateStore:
        return StateStore(
            self.state / "waiting",
            batch,
            StateLayout(schema, age="arrived_ts", time="event_ts", scope=["side"]),
        )

    def _answered_ledger(self, batch: MicroBatch) -> StateStore:
        layout = StateLayout(
            StructType.fromDDL(MATCHED_SCHEMA), age="arrived_ts", time="arrived_ts"
        )
        return StateStore(self.state / "answered", batch, layout)

    def _waits(self, watermarks: dict[str, int]) -> Column:
        """Return a predicate for records that can still be matched, given the other stream's watermark."""
        if self.wait_ms is None:
            return F.lit(True)
        other_watermark = F.when(
            F.col("side") == "left", F.lit(watermarks.get("right"))
        ).otherwise(F.lit(watermarks.get("left")))
        return F.coalesce(
            F.unix_millis("arrived_ts") + self.wait_ms >= other_watermark, F.lit(True)
        )

    def _left_cutoff(self, watermarks: dict[str, int]) -> float:
        """Return the arrival time below which left records have expired."""
        return (
            -math.inf
            if self.wait_ms is None
            else watermarks.get("right", -math.inf) - self.wait_ms
        )

    def _new_pairs(self, new_df: DataFrame, buffered_df: DataFrame | None) -> DataFrame:
        """Return the joined pairs that have a new record on at least one side."""
        new_left_df, new_right_df = split_sides(new_df)
        join_inputs = [(new_left_df, new_right_df)]
        if buffered_df is not None:
            old_left_df, old_right_df = split_sides(buffered_df)
            join_inputs = [
                (new_left_df, new_right_df.unionByName(old_right_df)),
                (old_left_df, new_right_df),
            ]
        pairs_df = reduce(
            DataFrame.unionByName,
            (window_join(*sides, self.window_ms, self.joiner) for sides in join_inputs),
        )
        if self.wait_ms is None:
            return pairs_df
        return pairs_df.filter(
            f"abs(unix_millis(left_arrived_ts) - unix_millis(right_arrived_ts)) <= {self.wait_ms}"
        )

    def _answered(
        self,
        pairs_df: DataFrame,
        batch: MicroBatch,
        was_retained: Column,
        watermarks: dict[str, int],
    ) -> DataFrame:
        """Save new matches and return left records matched so far, including at least those expiring in this batch."""
        current_df = pairs_df.selectExpr(
            "'left' AS side",
            "left_arrived_ts AS arrived_ts",
            "left_partition",
            "left_offset",
        ).distinct()
        store = self._answered_ledger(batch)
        previous_df = store.recall(
            lambda df: df.filter(was_retained),
            skip=store.not_due(self._left_cutoff(watermarks)),
        )
        store.note_oldest(
            pairs_df.select(F.min(F.unix_millis("left_arrived_ts"))).first()[0]
        )
        store.record(current_df.filter(self._waits(watermarks)))
        return (
            current_df if previous_df is None else current_df.unionByName(previous_df)
        )

    def _unanswered(self, expired_df: DataFrame, matched_df: DataFrame) -> DataFrame:
        """Return the expired left records absent from ``matched_df`` as pairs with a null right side."""
        left_df, right_df = (
            prefix_with_side(df, side)
            for df, side in zip(split_sides(expired_df), SIDES)
        )
        left_df = left_df.join(
            matched_df, ["left_offset", "left_partition"], "left_anti"
        )
        null_cols = {
            field.name: F.lit(None).cast(field.dataType)
            for field in right_df.drop("rec_key").schema
        }
        return to_joined_records(
            left_df.withColumns({**null_cols, "lag_ms": F.lit(None).cast("bigint")}),
            self.joiner,
        )


def _with_event_ms(records: DataFrame) -> DataFrame:
    return records.withColumn("_ms", F.unix_millis("event_ts"))
