"""Streaming jobs that incrementally maintain materialized tables."""

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.functions.time import utc_hour
from echoless.model import ARRIVAL_ORDER, RECORD_SCHEMA
from echoless.operators.records import select_key, with_string_members
from echoless.operators.rule import ARRIVAL_RULE
from echoless.sources.folders import Location
from echoless.sources.keyed_table import KeyedTable
from echoless.sources.topics import Source
from echoless.streaming.dedup import flag_batch_duplicates
from echoless.streaming.job import MicroBatch, StreamJob


class TableJob(StreamJob):
    """Upserts the changes of each micro-batch into the table at ``table_path``, exactly once.

    Unless ``merge`` is overridden, the first column of ``schema`` is the key and the remaining columns are summed.
    """

    schema: str

    def __init__(
        self,
        spark: SparkSession,
        state_path: Location,
        source: Source,
        table_path: Location,
    ):
        super().__init__(spark, state_path)
        self.source = self.paced(source)
        self.table = KeyedTable(spark, table_path, self.schema, self.merge)

    @abstractmethod
    def changes(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Return the rows to upsert for a micro-batch, with the columns of ``schema``. Keys need not be unique."""

    def merge(self, df: DataFrame) -> DataFrame:
        key_col, *count_cols = df.columns
        return df.groupBy(key_col).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )

    def stream(self) -> DataFrame:
        return self.source.stream()

    def process(self, df: DataFrame, batch: MicroBatch) -> None:
        self.table.upsert(self.changes(df, batch), batch.write_id)

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read()


class CountByValueJob(TableJob):
    """Maintains a running record count per key after re-keying by value."""

    schema = "rec_key string, n_records bigint"

    def stream(self) -> DataFrame:
        return (
            select_key(self.source.stream())
            .select("rec_key")
            .filter("rec_key IS NOT NULL")
        )

    def changes(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        return df.selectExpr("rec_key", "1 AS n_records")


class AccountEventsJob(TableJob):
    """Counts deduplicated events and dropped duplicates per account in a stream of JSON values."""

    schema = "account string, n_events bigint, n_duplicates bigint"
    rule = replace(ARRIVAL_RULE, event_id="event_id")

    def stream(self) -> DataFrame:
        return with_string_members(self.source.stream(), "event_id", "account").drop(
            "rec_value"
        )

    def changes(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        flagged_df = flag_batch_duplicates(
            df, self.rule, self.state / "changelog", batch
        ).filter("account IS NOT NULL")
        return flagged_df.selectExpr(
            "account",
            "int(NOT is_duplicate) AS n_events",
            "int(is_duplicate) AS n_duplicates",
        )


class DuplicateRateJob(TableJob):
    """Counts total, duplicate, bypassed (not checked for duplicates) and new records per UTC arrival hour."""

    schema = (
        "hour_start timestamp, n_records bigint, n_duplicates bigint, n_bypassed bigint"
    )
    rule = ARRIVAL_RULE

    def stream(self) -> DataFrame:
        return self.source.stream().select(
            *dict.fromkeys(("arrived_ts", *self.rule.columns))
        )

    def changes(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        is_bypassed = (
            F.col(self.rule.event_id).isNull() | F.col(self.rule.time).isNull()
        )
        return flag_batch_duplicates(
            df, self.rule, self.state / "changelog", batch
        ).select(
            utc_hour("arrived_ts").alias("hour_start"),
            F.lit(1).alias("n_records"),
            F.col("is_duplicate").cast("int").alias("n_duplicates"),
            is_bypassed.cast("int").alias("n_bypassed"),
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "*",
            "n_records - n_duplicates - n_bypassed AS n_new",
            "n_duplicates / n_records AS duplicate_rate",
        )


class LatestByKeyJob(TableJob):
    """Maintains the latest record per key, by arrival order. A null value is a tombstone that deletes its key.

    Tombstones are retained in the stored table so that replaying an older record cannot restore a deleted key.
    """

    schema = RECORD_SCHEMA

    def changes(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        return df.filter("rec_key IS NOT NULL")

    def merge(self, df: DataFrame) -> DataFrame:
        latest_record = F.max(F.struct(*ARRIVAL_ORDER, "rec_value", "event_ts"))
        return (
            df.groupBy("rec_key")
            .agg(latest_record.alias("last"))
            .select("rec_key", "last.*")
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("rec_value IS NOT NULL")
