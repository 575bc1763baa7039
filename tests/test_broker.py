"""Tests for the broker adapter, using a file-backed fake connector instead of a live broker."""

from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from echoless import PARTITION_RULE, Broker
from echoless.model import POSITION
from echoless.plans.jobs import run_all_jobs
from echoless.plans.joins import PAIRS_SQL
from tests import brute_force
from tests.support import (
    to_multiset,
    create_df,
    make_records,
    collect_rows,
    run_sql,
    read_stored_rows,
)

CONNECTOR_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)
BROKER_TIME_MS = 42


def file_broker(spark, root):
    end_offsets = defaultdict(int)

    class FileBroker(Broker):
        """A fake broker that assigns each message a timestamp and the next offset in its partition."""

        def load(self, topic, streaming):
            (root / topic).mkdir(exist_ok=True)
            return (
                (spark.readStream if streaming else spark.read)
                .schema(CONNECTOR_SCHEMA)
                .parquet(str(root / topic))
            )

        def save(self, topic, messages):
            table, offsets = messages.toArrow(), []
            for partition in table["partition"].to_pylist():
                offsets.append(end_offsets[topic, partition])
                end_offsets[topic, partition] += 1
            timestamps = pa.array(
                [BROKER_TIME_MS * 1000] * len(offsets), pa.timestamp("us", "UTC")
            )
            table_with_metadata = table.append_column(
                "offset", pa.array(offsets, pa.int64())
            ).append_column("timestamp", timestamps)
            pq.write_to_dataset(table_with_metadata, root / topic)

    return FileBroker(spark, servers="unused")


def test_records_and_headers_round_trip(spark, tmp_path):
    topic = file_broker(spark, tmp_path).topic("t", "note string")
    records = make_records(("é", -5), (None, None))
    topic.truncate()
    topic.append(
        create_df(spark, records).selectExpr("*", "rec_value AS note"), POSITION
    )
    assert to_multiset(topic.read().drop("partition_no")) == Counter(
        [
            (0, "k", "é", -5, BROKER_TIME_MS, "é"),
            (1, "k", None, None, BROKER_TIME_MS, None),
        ]
    )
    with pytest.raises(ValueError, match="holds records"):
        topic.truncate()


def test_event_time_falls_back_to_broker_timestamp_for_external_producers(
    spark, tmp_path
):
    broker = file_broker(spark, tmp_path)
    broker.save(
        "t",
        create_df(spark, [(None, b"v", 3)], "key binary, value binary, partition int"),
    )
    assert to_multiset(broker.topic("t").read()) == Counter(
        [(3, 0, None, "v", BROKER_TIME_MS, BROKER_TIME_MS)]
    )


def test_batched_writes_preserve_order_within_partition(spark, tmp_path, tiny_groups):
    records = [
        record._replace(rec_key=str(record.offset_no % 3))
        for record in make_records(*(("v", n) for n in range(900)))
    ]
    topic = file_broker(spark, tmp_path).topic("t")
    topic.forward(create_df(spark, records[::-1]))
    assert to_multiset(topic.read().drop("arrived_ts")) == Counter(
        record[:5] for record in records
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in (tmp_path / "t").iterdir())
        < 450
    )


@pytest.mark.parametrize("transport", ["broker", "folders"])
def test_all_jobs_are_correct_and_idempotent_on_each_transport(
    spark, awkward_folder, tmp_path, transport
):
    broker = file_broker(spark, tmp_path) if transport == "broker" else None
    first_run, second_run = (
        collect_rows(run_all_jobs(spark, awkward_folder, tmp_path / "work", broker))
        for _ in range(2)
    )
    assert Counter(first_run) == Counter(second_run)
    outputs = defaultdict(Counter)
    for row in second_run:
        outputs[row.job][row[3:]] += 1

    input_records = read_stored_rows(awkward_folder, "input_log")
    verdicts = brute_force.classify_records(input_records, PARTITION_RULE)
    assert outputs["dedup"] == Counter(
        r[2:5] for r in input_records if verdicts[brute_force.position(r)] != "dropped"
    )
    assert outputs["join"] == to_multiset(
        run_sql(
            awkward_folder, f"SELECT rec_key, rec_value, event_ts FROM ({PAIRS_SQL})"
        )
    )
    assert outputs["rekey"] == Counter(
        (r.rec_value, r.rec_value, r.event_ts) for r in input_records
    )
