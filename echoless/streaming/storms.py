"""Streaming alerts for retry storms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.model import ARRIVAL_ORDER, POSITION
from echoless.operators.storms import StormRule, find_storm_onsets
from echoless.sources.folders import Folder, Location, read_folders
from echoless.sources.topics import Source
from echoless.streaming.job import MicroBatch, StreamJob
from echoless.streaming.ledger import StateLayout, StateStore

ALERT_SCHEMA = "partition_no int, offset_no bigint, event_id string, alert_ts timestamp"


class StormAlertJob(StreamJob):
    """Appends one alert to the table at ``alerts_path`` for each record that marks the onset of a retry storm."""

    def __init__(
        self,
        spark: SparkSession,
        state_path: Location,
        source: Source,
        alerts_path: Location,
        rule: StormRule = StormRule(),
    ):
        super().__init__(spark, state_path)
        self.source = self.paced(source)
        self.rule = rule
        self._alerts = Folder(spark, str(alerts_path))

    def stream(self) -> DataFrame:
        return (
            self.source.stream()
            .select("rec_value", *ARRIVAL_ORDER)
            .filter("rec_value IS NOT NULL")
        )

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        df = batch.keep(df)
        state_store = StateStore(
            self.state / "arrivals",
            batch,
            StateLayout(df.schema, age="arrived_ts", time="arrived_ts"),
        )
        history_df = state_store.recall(self._recent)
        state_store.record(self._recent(df))

        arrivals_df = df.withColumn("is_new", F.lit(True))
        if history_df is not None:
            arrivals_df = arrivals_df.unionByName(
                self._recent(history_df).withColumn("is_new", F.lit(False))
            )
        onsets_df = find_storm_onsets(arrivals_df, self.rule).filter("is_new")
        alerts_df = onsets_df.selectExpr(
            *POSITION, "rec_value AS event_id", "arrived_ts AS alert_ts"
        )
        (self._alerts / batch.label).publish(alerts_df)

    def alerts(self) -> DataFrame:
        """Return all alerts written so far."""
        return read_folders(self.spark, self._alerts.children(), ALERT_SCHEMA)

    def _recent(self, df: DataFrame) -> DataFrame:
        arrival_ms = F.unix_millis("arrived_ts")
        return df.filter(
            arrival_ms >= df.select(F.max(arrival_ms)).scalar() - self.rule.memory_ms
        )
