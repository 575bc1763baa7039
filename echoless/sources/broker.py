"""Kafka topics accessed through Spark's ``spark-sql-kafka-0-10`` connector, which must be on the classpath.

A Kafka record has no fields for our header columns, and the connector cannot set its timestamp. Both are serialized
as JSON in one record header; records from other producers lack that header and fall back to their Kafka timestamp.
Delivery is at-least-once, so unlike with file-backed topics, a retried micro-batch can write duplicates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoless.functions.text import decode_text, encode_text, partition_for_key
from echoless.model import TOPIC_PARTITIONS
from echoless.operators.running import sample_range_bounds, with_range_id
from echoless.settings import rows_per_batch, get_rows_per_group
from echoless.sources.cache import CacheScope
from echoless.sources.folders import read_folders, create_scratch_folder
from echoless.sources.topics import WriteId, header_names

METADATA_HEADER = "echoless"
GROUPS_PER_CHUNK = 20


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster. Provides topics like a ``TopicStore``, but they must already exist."""

    spark: SparkSession
    servers: str
    partitions: int = TOPIC_PARTITIONS

    def topic(self, name: str, headers: str = "") -> "BrokerTopic":
        return BrokerTopic(self, name, headers)

    def load(self, topic: str, streaming: bool) -> DataFrame:
        """Read a topic's committed records from the earliest offset, in the connector's schema."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **(
                {"maxOffsetsPerTrigger": rows_per_batch(self.spark)}
                if streaming
                else {}
            ),
        }
        return (
            (self.spark.readStream if streaming else self.spark.read)
            .format("kafka")
            .options(**options)
            .load()
        )

    def save(self, topic: str, messages: DataFrame) -> None:
        """Write messages to a topic. They must match the connector's schema."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.enable.idempotence": "true",
        }
        messages.write.format("kafka").options(**options, topic=topic).mode(
            "append"
        ).save()


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic on a ``Broker``. The broker assigns all offsets."""

    broker: Broker
    name: str
    headers: str = ""

    def read(self) -> DataFrame:
        return self._decode(
            self.broker.load(self.name, streaming=False), arrival=F.col("timestamp")
        )

    def stream(self) -> DataFrame:
        """Stream the topic. Arrival time is the micro-batch timestamp, which Spark restores after a restart."""
        return self._decode(
            self.broker.load(self.name, streaming=True), arrival=F.current_timestamp()
        )

    def append(
        self, records: DataFrame, order: Sequence[str], write_id: WriteId | None = None
    ) -> None:
        self._send(
            records,
            partition_for_key("rec_key", self.broker.partitions, F.xxhash64(*order)),
            order,
        )

    def forward(self, records: DataFrame, write_id: WriteId | None = None) -> None:
        self._send(records, F.col("partition_no"), ["offset_no", "partition_no"])

    def truncate(self) -> None:
        """Raise if the topic is not empty, since Spark cannot truncate a Kafka topic."""
        if not self.read().isEmpty():
            raise ValueError(
                f"topic {self.name} holds records; empty it on the broker or name a new one"
            )

    def _send(
        self, records: DataFrame, partition: Column, order: Sequence[str]
    ) -> None:
        metadata = F.struct(
            F.unix_millis("event_ts").alias("event_ms"), *header_names(self.headers)
        )
        header = F.struct(
            F.lit(METADATA_HEADER).alias("key"),
            F.to_json(metadata).cast("binary").alias("value"),
        )
        fields = [
            encode_text("rec_key").alias("key"),
            encode_text("rec_value").alias("value"),
        ]
        # Kafka only preserves order per producer, so within a chunk each partition is written by a single task.
        for chunk_df in _iter_ordered_chunks(
            records.withColumn("_partition", partition), order
        ):
            sorted_df = chunk_df.repartition("_partition").sortWithinPartitions(*order)
            messages = sorted_df.select(
                *fields,
                F.col("_partition").alias("partition"),
                F.array(header).alias("headers"),
            )
            self.broker.save(self.name, messages)

    def _decode(self, messages: DataFrame, arrival: Column) -> DataFrame:
        header_json = F.expr(
            f"CAST(get(filter(headers, h -> h.key = '{METADATA_HEADER}'), 0).value AS STRING)"
        )
        metadata = F.from_json(
            header_json, ", ".join(filter(None, ("event_ms bigint", self.headers)))
        )
        kafka_ts_sql = "IF(unix_millis(timestamp) >= 0, timestamp, NULL)"
        return messages.withColumn("carried", metadata).select(
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("offset_no"),
            decode_text("key").alias("rec_key"),
            decode_text("value").alias("rec_value"),
            F.expr(
                f"IF(carried IS NULL, {kafka_ts_sql}, timestamp_millis(carried.event_ms)) AS event_ts"
            ),
            arrival.alias("arrived_ts"),
            *(f"carried.{name}" for name in header_names(self.headers)),
        )


def _iter_ordered_chunks(
    records: DataFrame, order: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the records in consecutive ranges of ``order``, so no task receives an entire skewed key or partition."""
    spark = records.sparkSession
    with CacheScope() as cache:
        n_records = cache.keep(records).count()
        bounds = sample_range_bounds(
            records,
            order,
            n_records,
            ceil(n_records / (GROUPS_PER_CHUNK * get_rows_per_group(spark))),
        )
        if not bounds:
            yield records
            return
        with create_scratch_folder(spark, "waves").draft() as staging_dir:
            chunked_df = with_range_id(records, order, bounds).withColumnRenamed(
                "_range", "wave"
            )
            chunked_df.write.partitionBy("wave").parquet(staging_dir.path)
            for chunk_id in staging_dir.numbers("wave"):
                yield read_folders(
                    spark, [staging_dir / f"wave={chunk_id}"], records.schema
                )
