"""Jobs that process a log incrementally by UTC arrival date."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.functions.time import DAY_MS, to_epoch_ms, utc_date
from echoless.model import ARRIVAL_ORDER, RECORD_SCHEMA
from echoless.operators.dedup import (
    drop_duplicates,
    get_lookup_bounds,
    to_observations,
    prune_observations,
)
from echoless.operators.rule import DedupRule
from echoless.sources.cache import CacheScope
from echoless.sources.folders import (
    Folder,
    Location,
    read_folders,
    create_scratch_folder,
)
from echoless.sources.keyed_table import KeyedTable

REGISTRY_SCHEMA = (
    "event_id string, arrived_ts timestamp, partition_no int, offset_no bigint, rec_key string, first_ts timestamp, "
    "last_ts timestamp, n_records bigint"
)


def split_by_day(log_df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each arrival date and its records, oldest first. The DataFrames are valid only until iteration ends.

    The log is partitioned into scratch folders in one pass, since filtering by date could need a full scan per day.
    """
    staging_folder = create_scratch_folder(log_df.sparkSession, "days") / "log"
    staging_folder.publish(
        log_df.withColumn("day", utc_date("arrived_ts")), partition_by=["day"]
    )
    for name in staging_folder.names():
        yield date.fromisoformat(name.removeprefix("day=")), read_folders(
            log_df.sparkSession, [staging_folder / name], log_df.schema
        )
    staging_folder.discard_if_own()


class CleanTable:
    """A deduplicated log partitioned by ``load_date``, plus the observations needed to deduplicate later loads."""

    def __init__(
        self, spark: SparkSession, path: Location, rule: DedupRule = DedupRule()
    ):
        if rule.retention_ms is not None:
            raise ValueError(
                "a clean table compares with all earlier days, so its rule cannot have a retention"
            )
        self.spark, self.rule = spark, rule
        self._records, self._sightings = (
            Folder(spark, str(path)) / name for name in ("records", "sightings")
        )

    def load(self, log_df: DataFrame) -> None:
        """Load ``log_df`` day by day, resuming from the first incomplete day."""
        for day, records in split_by_day(log_df):
            self.load_day(day, records)

    def load_day(self, day: date, records: DataFrame) -> None:
        """Atomically load all records that arrived on ``day``. This is a no-op if the day is already loaded."""
        partition = f"load_date={day}"
        loaded_partitions = self._records.names()
        if partition in loaded_partitions:
            return
        if loaded_partitions and partition < loaded_partitions[-1]:
            raise ValueError(
                f"{day} cannot be loaded after a later day, whose duplicates it might reveal"
            )
        observations_df = to_observations(records, self.rule)
        event_day = F.floor(to_epoch_ms(observations_df, self.rule.time) / DAY_MS)
        (self._sightings / partition).publish(
            observations_df.withColumn("event_day", event_day),
            partition_by=["event_day"],
        )
        with CacheScope() as cache:
            seen_df = None
            if loaded_partitions:
                bounds = get_lookup_bounds(records, self.rule)
                history_df = read_folders(
                    self.spark,
                    list(self._days_within(bounds.spans, loaded_partitions)),
                    observations_df.schema,
                )
                seen_df = cache.keep(prune_observations(history_df, bounds, self.rule))
            (self._records / partition).publish(
                drop_duplicates(records, self.rule, seen_df)
            )

    def read(self) -> DataFrame:
        """Return the deduplicated records from all completed loads, with their ``load_date``."""
        schema = f"{RECORD_SCHEMA}, load_date date"
        return read_folders(
            self.spark, self._records.children(), schema, base=self._records
        )

    def _days_within(
        self, time_ranges: Sequence[tuple[int, int]], load_partitions: Sequence[str]
    ) -> Iterator[Folder]:
        """Yield the ``event_day`` folders under ``load_partitions`` that overlap any of the time ranges."""
        for partition in load_partitions:
            for day in (self._sightings / partition).numbers("event_day"):
                if any(
                    start < (day + 1) * DAY_MS and day * DAY_MS < end
                    for start, end in time_ranges
                ):
                    yield self._sightings / partition / f"event_day={day}"


class IdRegistry(KeyedTable):
    """Stores one row per distinct record value, with its first arrival, event-time range and record count."""

    def __init__(self, spark: SparkSession, path: Location):
        super().__init__(spark, path, REGISTRY_SCHEMA, _merge_registry_rows)

    def load(self, log_df: DataFrame) -> None:
        """Upsert ``log_df`` into the registry day by day."""
        for day, records in split_by_day(log_df):
            self.merge_day(day, records)

    def merge_day(self, day: date, records: DataFrame) -> None:
        """Upsert all records that arrived on ``day``. Days may be merged in any order, and each is applied once."""
        updates_df = records.filter("rec_value IS NOT NULL").selectExpr(
            "*",
            "rec_value AS event_id",
            "event_ts AS first_ts",
            "event_ts AS last_ts",
            "1 AS n_records",
        )
        self.upsert(updates_df, str(day))


def _merge_registry_rows(rows: DataFrame) -> DataFrame:
    merged_df = rows.groupBy("event_id").agg(
        F.min(F.struct(*ARRIVAL_ORDER, "rec_key")).alias("first"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_records").alias("n_records"),
    )
    return merged_df.select("event_id", "first.*", "first_ts", "last_ts", "n_records")
