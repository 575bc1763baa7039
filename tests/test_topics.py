"""Tests for topics, keyed tables, and the producers and consumers built on them."""

import threading
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from echoless import (
    PARTITION_RULE,
    ConsumerGroup,
    PositionTable,
    TopicStore,
    publish,
    publish_committed,
)
from echoless.model import POSITION
from echoless.plans.delivery import rewind_to_time, write_idempotent
from echoless.plans.jobs import json_dedup_rekey_job, rekey_job
from echoless.plans.records import JSON_MEMBERS_SQL, write_records
from echoless.settings import ROWS_PER_BATCH_KEY
from echoless.sources.cache import CacheScope
from echoless.sources.folders import Folder, create_scratch_folder
from echoless.sources.keyed_table import KeyedTable
from echoless.sources.tables import SCHEMAS
from echoless.sources.topics import ConcurrentWriteError, PositionError, WriteId
from tests import brute_force
from tests.support import (
    to_multiset,
    create_df,
    make_records,
    collect_rows,
    run_sql,
    setting,
    read_stored_rows,
)


def assert_partitioned_in_order(rows, source_col, order_col, start_offsets=None):
    """Assert that keys are hash-partitioned, offsets are contiguous and each partition preserves per-source order."""
    partitions = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset_no):
        assert row.partition_no in (
            range(12)
            if row.rec_key is None
            else [zlib.crc32(row.rec_key.encode()) % 12]
        )
        partitions[getattr(row, "topic", None), row.partition_no].append(row)
    for (_, partition), partition_rows in partitions.items():
        start = (start_offsets or {}).get(partition, 0)
        assert [row.offset_no for row in partition_rows] == list(
            range(start, start + len(partition_rows))
        )
        source_positions = [
            (getattr(row, source_col), getattr(row, order_col))
            for row in partition_rows
        ]
        assert sorted(source_positions, key=lambda position: position[0]) == sorted(
            source_positions
        )


def sends(spark, *rows):
    """Build a DataFrame of sends for a single producer from (seq_no, txn_id, topic) tuples."""
    return create_df(
        spark,
        [(1, seq, txn, topic, "k", "v", 0) for seq, txn, topic in rows],
        SCHEMAS["producer_sends"],
    )


def calls(spark, *rows):
    return create_df(
        spark, [(txn, name, 0) for txn, name in rows], SCHEMAS["txn_calls"]
    )


def test_appended_records_continue_from_end_offsets(spark, awkward_folder, any_groups):
    rows = collect_rows(write_records(spark, awkward_folder))
    assert Counter(row[:2] + row[4:] for row in rows) == Counter(
        r[:5] for r in read_stored_rows(awkward_folder, "json_log")
    )
    existing = sorted(
        record[:2] for record in read_stored_rows(awkward_folder, "input_log")
    )
    end_offsets = {partition: offset + 1 for partition, offset in existing}
    assert_partitioned_in_order(rows, "source_partition", "source_offset", end_offsets)


def test_sends_are_written_exactly_once_and_in_order(spark, awkward_folder, any_groups):
    rows = collect_rows(write_idempotent(spark, awkward_folder))
    unique_sends = {
        send
        for send in read_stored_rows(awkward_folder, "producer_sends")
        if send.txn_id is None
    }
    assert Counter(row[:3] + row[5:] for row in rows) == Counter(
        send[:2] + send[3:] for send in unique_sends
    )
    assert_partitioned_in_order(rows, "producer_id", "seq_no")


def test_rekey_preserves_order_across_batches(spark, awkward_folder, tiny_groups):
    with setting(spark, ROWS_PER_BATCH_KEY, 300):
        rows = collect_rows(rekey_job(spark, awkward_folder))
    expected = [
        record._replace(rec_key=record.rec_value)[:5]
        for record in read_stored_rows(awkward_folder, "input_log")
    ]
    assert Counter(row[:2] + row[4:] for row in rows) == Counter(expected)
    assert_partitioned_in_order(rows, "source_partition", "source_offset")


@pytest.mark.slow
def test_json_events_are_deduplicated_and_rekeyed_across_batches(spark, awkward_folder):
    with setting(spark, ROWS_PER_BATCH_KEY, 150):
        rows = collect_rows(json_dedup_rekey_job(spark, awkward_folder))
    log = collect_rows(run_sql(awkward_folder, JSON_MEMBERS_SQL))
    statuses = brute_force.classify_records(
        [record._replace(rec_value=record.event_id) for record in log], PARTITION_RULE
    )
    deduplicated = [
        record for record in log if statuses[brute_force.position(record)] != "dropped"
    ]
    assert len(deduplicated) < len(log)
    assert Counter(row[:2] + row[4:] for row in rows) == Counter(
        (r.partition_no, r.offset_no, r.account, r.rec_value, r.event_ts, r.event_id)
        for r in deduplicated
    )
    assert_partitioned_in_order(rows, "source_partition", "source_offset")


def test_records_are_stored_as_bytes_and_writes_are_idempotent_by_write_id(
    spark, tmp_path
):
    topic = TopicStore(spark, tmp_path).topic("t")
    records = make_records(("é", 1), ("", None), (None, 2))
    assert topic.read().count() == 0
    for _ in range(2):
        topic.forward(create_df(spark, records), WriteId("writer", 0))
    assert to_multiset(topic.read()) == Counter(records)
    assert Counter(pq.read_table(tmp_path)["value_bytes"].to_pylist()) == Counter(
        [b"\xc3\xa9", b"", None]
    )


def test_truncate_soft_deletes_only_target_topic(spark, tmp_path):
    store = TopicStore(spark, tmp_path)
    records = create_df(spark, make_records(("v", 0)))
    truncated = store.topic("emptied")
    other = store.topic("other")
    truncated.append(records, POSITION)
    other.forward(records)
    truncated.truncate()
    truncated.append(records, POSITION)
    assert to_multiset(store.read().select("topic", "offset_no")) == Counter(
        [("emptied", 1), ("other", 0)]
    )
    assert pq.read_table(tmp_path).num_rows == 3


def test_forward_from_another_writer_rejects_offsets_below_end_offset(spark, tmp_path):
    topic = TopicStore(spark, tmp_path).topic("t")
    topic.forward(
        create_df(spark, make_records(("a", 0), first_offset=5)), WriteId("first", 0)
    )
    for offset in (5, 2):
        with pytest.raises(PositionError, match="reached offset 5"):
            topic.forward(
                create_df(spark, make_records(("b", 0), first_offset=offset)),
                WriteId("second", 0),
            )
    topic.forward(
        create_df(
            spark,
            make_records(("c", 0), first_offset=6)
            + make_records(("d", 0), partition=1),
        ),
        WriteId("second", 0),
    )
    assert sorted(row.rec_value for row in collect_rows(topic.read())) == [
        "a",
        "c",
        "d",
    ]


def test_next_commit_is_found_without_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Folder, "names")
    for commit_no in range(20):
        assert TopicStore(spark, tmp_path).next_commit() == commit_no
        (tmp_path / f"commit={commit_no:010d}").mkdir()


def test_concurrent_appends_all_succeed(spark, tmp_path):
    store = TopicStore(spark, tmp_path)
    records = create_df(spark, make_records(("v", 0)))
    with ThreadPoolExecutor(5) as pool:
        list(
            pool.map(
                lambda name: store.topic(name.lower()).append(
                    records, POSITION, WriteId(name, 0)
                ),
                "abcdD",
            )
        )
    assert to_multiset(store.read().select("topic", "offset_no")) == Counter(
        [*((name, 0) for name in "abcd"), ("d", 1)]
    )


def test_write_is_rejected_if_topic_changed_since_planning(spark, tmp_path):
    store = TopicStore(spark, tmp_path)
    publish(store, sends(spark, (0, None, "t")))
    with pytest.raises(ConcurrentWriteError):
        store.append("t", sends(spark, (1, None, "t")), ["seq_no"], planned_at=0)
    assert store.read().count() == 1


def test_retried_sends_are_idempotent_across_writes(spark, tmp_path):
    store = TopicStore(spark, tmp_path)
    first = to_multiset(
        publish(store, sends(spark, (0, None, "t"), (1, None, "t"), (0, None, "t")))
    )
    second = publish(store, sends(spark, (1, None, "t"), (2, None, "t")))
    assert first < to_multiset(second)
    assert to_multiset(second.select("seq_no", "offset_no")) == Counter(
        [(0, 0), (1, 1), (2, 2)]
    )
    publish(store, sends(spark, (2, None, "t")))
    assert store.next_commit() == 2


def test_transactions_are_atomic_and_visible_only_after_commit(spark, tmp_path):
    store = TopicStore(spark, tmp_path)
    pending = sends(
        spark, (0, 1, "a"), (1, 1, "b"), (2, 2, "a"), (3, 3, "a"), (4, 3, "b")
    )
    initial_calls = [(1, "commit"), (2, "commit"), (2, "abort"), (3, "begin")]
    for extra_calls, expected_seq_nos in (
        ([], [0, 1]),
        ([(3, "commit")], [0, 1, 3, 4]),
    ):
        receipts = publish_committed(
            store, pending, calls(spark, *initial_calls, *extra_calls)
        )
        assert sorted(row.seq_no for row in collect_rows(receipts)) == expected_seq_nos


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    topic = TopicStore(spark, tmp_path).topic("t")
    records = create_df(spark, make_records(*[("v", 0)] * 8)).repartition(4)
    fail_on_last_record = F.when(
        F.col("offset_no") == 7, F.raise_error("disk full")
    ).otherwise(F.col("rec_value"))
    with pytest.raises(Exception, match="disk full"):
        topic.forward(
            records.withColumn("rec_value", fail_on_last_record), WriteId("writer", 0)
        )
    assert topic.read().count() == 0
    topic.forward(records, WriteId("writer", 0))
    assert topic.read().count() == 8


def test_consumer_group_delivers_exactly_once_after_crash_and_replays_after_rewind(
    spark, tmp_path, monkeypatch
):
    topic = TopicStore(spark, tmp_path / "topics").topic("t")
    positions = PositionTable(spark, tmp_path / "positions")
    offsets_schema = "group_name string, partition_no int, next_offset bigint"
    positions.move(create_df(spark, [("other", 0, 1)], offsets_schema), "start")
    group = ConsumerGroup("night shift/1", topic, positions, tmp_path / "deliveries")
    topic.forward(create_df(spark, make_records(("a", 0), ("b", 0))))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(positions, "move", lambda *_: 1 / 0)
        group.poll()
    assert group.saved_positions().count() == 0

    topic.forward(create_df(spark, make_records(("c", 0), first_offset=9)))
    assert [row.rec_value for row in collect_rows(group.poll())] == ["c"]
    assert group.poll().count() == 0
    assert sorted(row.rec_value for row in collect_rows(group.delivered())) == [
        "a",
        "b",
        "c",
    ]
    assert to_multiset(positions.read().drop("commit_no")) == Counter(
        [("other", 0, 1), (group.name, 0, 10)]
    )

    positions.move(create_df(spark, [(group.name, 0, 1)], offsets_schema), "rewind")
    assert sorted(row.rec_value for row in collect_rows(group.poll())) == ["b", "c"]


def test_failed_offset_commit_does_not_cause_redelivery_to_another_folder(
    spark, tmp_path, monkeypatch
):
    topic = TopicStore(spark, tmp_path / "topics").topic("t")
    positions = PositionTable(spark, tmp_path / "positions")
    topic.forward(create_df(spark, make_records(("a", 0))))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(positions, "move", lambda *_: 1 / 0)
        ConsumerGroup("g", topic, positions, tmp_path / "first").poll()
    assert ConsumerGroup("g", topic, positions, tmp_path / "second").poll().isEmpty()


def test_consumer_group_polls_topic_until_stopped(spark, tmp_path):
    topic = TopicStore(spark, tmp_path / "topics").topic("t")
    positions = PositionTable(spark, tmp_path / "positions")
    group = ConsumerGroup("g", topic, positions, tmp_path / "deliveries")
    stop_event = threading.Event()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(group.follow, stop_event, 50)
        topic.forward(create_df(spark, make_records(("a", 0))))
        while not future.done() and group.saved_positions().isEmpty():
            stop_event.wait(0.1)
        stop_event.set()
        future.result()
    assert [row.rec_value for row in collect_rows(group.delivered())] == ["a"]


def test_rewind_commits_reported_offsets(spark, awkward_folder, tmp_path):
    new_offsets = rewind_to_time(spark, awkward_folder, tmp_path).select(
        "group_name", "partition_no", "new_offset"
    )
    assert (
        Counter()
        < to_multiset(new_offsets)
        <= to_multiset(
            PositionTable(spark, tmp_path / "positions").read().drop("commit_no")
        )
    )


@pytest.mark.parametrize(
    "label", ["change-{}".format, partial(WriteId, "change-0")], ids=["name", "number"]
)
def test_keyed_table_upserts_are_idempotent_across_compactions(
    spark, tmp_path, monkeypatch, label
):
    monkeypatch.setattr("echoless.sources.keyed_table.MAX_UNCOMPACTED_CHANGES", 1)
    schema = "key bigint, n bigint"
    table = KeyedTable(
        spark, tmp_path, schema, lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    for write_no in (0, 1, 2, 3, 4, 0, 4):
        table.upsert(
            create_df(spark, [(0, 1), (write_no, 10)], schema), label(write_no)
        )
    assert to_multiset(table.read()) == Counter(
        [(0, 15), (1, 10), (2, 10), (3, 10), (4, 10)]
    )
    assert not (tmp_path / "changes" / "change-0-0").exists()


def test_externally_created_folders_are_not_overwritten_or_deleted(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    external_folder = Folder(spark, str(tmp_path)) / "theirs"
    assert not external_folder.publish(spark.range(1))
    external_folder.discard_if_own()
    assert external_folder.exists() and external_folder.names() == []


def test_cache_scope_unpersists_and_deletes_files_on_exit(spark):
    with CacheScope() as cache:
        cached_df = cache.keep(spark.range(2))
        materialized_df = cache.store(spark.range(3))
        file = Folder(spark, materialized_df.inputFiles()[0])
        assert cached_df.is_cached and file.exists() and materialized_df.count() == 3
    assert not cached_df.is_cached and not file.exists()


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    scratch = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.path.startswith(checkpoint_dir)
