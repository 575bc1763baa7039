"""Tests for shutdown, failure recovery, resets and state expiry. The SQL parity tests cover batch size invariance."""

import random
import threading
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from echoless import ARRIVAL_RULE, DedupJob, DedupRule, JoinJob, RekeyJob, TopicStore
from echoless.cli import follow
from echoless.functions.time import DAY_MS, HOUR_MS
from echoless.model import PAIR_HEADERS, SOURCE_HEADERS
from echoless.operators.storms import StormRule, find_storm_onsets
from echoless.settings import ROWS_PER_BATCH_KEY
from echoless.sources.folders import Folder
from echoless.sources.tables import SCHEMAS
from echoless.sources.topics import WriteId
from echoless.streaming.ingest import WireIngestJob
from echoless.streaming.ledger import find_expired_state
from echoless.streaming.storms import StormAlertJob
from echoless.streaming.tables import CountByValueJob, LatestByKeyJob
from tests import brute_force
from tests.support import (
    FileStreamFeed,
    Record,
    to_multiset,
    create_df,
    make_records,
    collect_rows,
    setting,
    unreadable,
)


@pytest.fixture
def store(spark, tmp_path):
    return TopicStore(spark, tmp_path / "topics")


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamFeed(spark, tmp_path / "feed")


def values(topic):
    return sorted(row.rec_value for row in collect_rows(topic.read()))


def run_and_crash_before_commit(job):
    """Run the job and fail after a micro-batch finishes its writes but before Spark commits it."""

    def process_and_crash(batch_df, batch_id):
        type(job).process(job, batch_df, batch_id)
        raise OSError("machine lost")

    job.process = process_and_crash
    with pytest.raises(Exception, match="machine lost"):
        job.run_available()
    del job.process


class UnreachableTopic:
    def forward(self, records, write_id):
        raise OSError("topic unreachable")


def test_failure_between_sink_writes_causes_no_data_loss_or_duplicates(
    spark, tmp_path, store, feed
):
    intermediate = store.topic("through")
    output = store.topic("output")
    feed.add(make_records(("a", 0), ("a", 1000)))
    with pytest.raises(Exception, match="topic unreachable"):
        DedupJob(
            spark, tmp_path / "state", feed, [intermediate, UnreachableTopic()]
        ).run_available()
    assert (values(intermediate), values(output)) == (["a"], [])

    feed.add(make_records(("a", 151_000), ("b", 0), first_offset=2))
    job = DedupJob(spark, tmp_path / "state", feed, [intermediate, output])
    job.run_available()
    assert values(intermediate) == values(output) == ["a", "b"]
    assert sorted(row.event_ts for row in collect_rows(job.changelog())) == [
        0,
        0,
        1000,
        151_000,
    ]


def test_backlog_is_batched_on_commit_boundaries_across_crash(spark, tmp_path, store):
    source = store.topic("input")
    log = make_records(*((value, 0) for value in "abacbdeafgah"))

    def make_job():
        return DedupJob(
            spark, tmp_path / "state", source, [store.topic("output")], DedupRule()
        )

    for start, end in pairwise([0, 1, 3, 8, 10]):
        source.forward(create_df(spark, log[start:end]), WriteId("loader", start))
    with setting(spark, ROWS_PER_BATCH_KEY, 3):
        run_and_crash_before_commit(make_job())
        make_job().run_available()
        source.forward(create_df(spark, log[10:]), WriteId("loader", 10))
        make_job().run_available()
    assert Counter(row.batch for row in collect_rows(make_job().changelog())) == {
        0: 3,
        1: 5,
        2: 2,
        3: 2,
    }
    assert sorted(
        row.offset_no for row in collect_rows(store.topic("output").read())
    ) == [0, 1, 3, 5, 6, 8, 9, 11]


def test_join_drains_uneven_backlogs_before_streaming(spark, tmp_path, store):
    left = store.topic("left")
    right = store.topic("right")
    output = store.topic("joined", PAIR_HEADERS)
    for topic, count in ((left, 3), (right, 2)):
        for record in make_records(*[("v", 0)] * count):
            topic.forward(
                create_df(spark, [record]), WriteId(topic.name, record.offset_no)
            )
    with setting(spark, ROWS_PER_BATCH_KEY, 1):
        query = JoinJob(spark, tmp_path / "state", left, right, output).start(
            "100 milliseconds"
        )
    query.processAllAvailable()
    query.stop()
    assert query.recentProgress[0].batchId == 2
    assert to_multiset(output.read().select("left_offset", "right_offset")) == Counter(
        product(range(3), range(2))
    )


def test_expired_dedup_state_is_evicted(spark, tmp_path, store, feed):
    job = DedupJob(
        spark,
        tmp_path / "state",
        feed,
        [store.topic("output")],
        ARRIVAL_RULE,
        keep_changelog=False,
    )
    for offset, arrival in enumerate([0, HOUR_MS + 1, 2 * HOUR_MS + 1, 4 * HOUR_MS]):
        feed.add([Record(0, offset, "k", "a", 0, arrival)])
        job.run_available()
    assert sorted(
        row.offset_no for row in collect_rows(store.topic("output").read())
    ) == [0, 1, 3]
    assert sorted(row.batch for row in collect_rows(job.changelog())) == [1, 2, 3]


def test_batch_reads_only_state_within_lookback_range(spark, tmp_path, store, feed):
    job = DedupJob(
        spark, tmp_path / "state", feed, [store.topic("output")], DedupRule()
    )
    for day in range(4):
        feed.add(make_records(("a", day * DAY_MS), first_offset=day))
        job.run_available()
    # Deliberately corrupt the state for these days so that reading it would fail.
    for file in Path(job.state.path).glob("changelog/batch=[02]/part-*"):
        file.write_bytes(b"not parquet")
    feed.add(make_records(("a", DAY_MS + 1), ("b", 4 * DAY_MS), first_offset=4))
    job.run_available()
    assert values(store.topic("output")) == list("aaaab")


def test_finds_expired_state_from_previous_process(
    spark, tmp_path, store, feed, monkeypatch
):
    monkeypatch.setattr(Folder, "discard_if_own", lambda folder: None)
    lowercase_id = F.lower("rec_value")
    job = DedupJob(
        spark,
        tmp_path / "state",
        feed,
        [store.topic("output")],
        ARRIVAL_RULE,
        event_id=lowercase_id,
    )
    for offset, (value, hours) in enumerate([("a", 0), ("a", 2), ("A", 2), ("b", 2)]):
        feed.add([Record(0, offset, "k", value, 0, hours * HOUR_MS)])
        job.run_available()
    assert find_expired_state(Folder(spark, str(tmp_path / "state"))) == [
        job.state / "changelog" / "batch=0"
    ]
    assert values(store.topic("output")) == list("aab")


def test_outer_join_reads_only_batches_with_timed_out_records(spark, tmp_path, store):
    def make_record(offset, key, hours):
        return Record(0, offset, key, "v", hours * HOUR_MS, hours * HOUR_MS)

    left = FileStreamFeed(spark, tmp_path / "left")
    right = FileStreamFeed(spark, tmp_path / "right")
    output = store.topic("joined", PAIR_HEADERS)
    job = JoinJob(
        spark,
        tmp_path / "state",
        left,
        right,
        output,
        wait_ms=10 * HOUR_MS,
        left_outer=True,
    )
    for step in range(3):
        left.add(
            [
                make_record(2 * step, "answered", 4 * step),
                make_record(2 * step + 1, "alone", 4 * step),
            ]
        )
        right.add([make_record(step, "answered", 4 * step)])
        job.run_available()
    # The records from hour 4 are exactly at the timeout boundary and have not expired yet.
    right.add([make_record(3, "other", 14)])
    with unreadable(Path(job.state.path).glob("*/batch=1/part-*")):
        job.run_available()
    expected = [(0, 0), (2, 1), (4, 2), (1, None)]
    assert to_multiset(output.read().select("left_offset", "right_offset")) == Counter(
        expected
    )
    job.finish()
    assert to_multiset(output.read().select("left_offset", "right_offset")) == Counter(
        [*expected, (3, None), (5, None)]
    )


def test_outer_join_emits_matches_immediately_and_unmatched_records_on_timeout(
    spark, tmp_path, store
):
    left = FileStreamFeed(spark, tmp_path / "left")
    right = FileStreamFeed(spark, tmp_path / "right")
    output = store.topic("joined", PAIR_HEADERS)

    def make_job():
        return JoinJob(spark, tmp_path / "state", left, right, output, left_outer=True)

    left.add([Record(0, 0, "a", "asked", 0, 0), Record(0, 1, "b", "ignored", 0, 0)])
    left.add([Record(0, 2, "c", "last", 0, 9 * DAY_MS)])
    make_job().run_available()
    assert values(output) == []

    right.add([Record(0, 0, "a", "just in time", 0, DAY_MS)])
    run_and_crash_before_commit(make_job())
    assert values(output) == ["left=asked, right=just in time"]

    right.add([Record(0, 1, "b", "too late", 0, DAY_MS + 1)])
    make_job().run_available()
    assert values(output) == [
        "left=asked, right=just in time",
        "left=ignored, right=null",
    ]

    for _ in range(2):
        make_job().finish()
    assert values(output) == [
        "left=asked, right=just in time",
        "left=ignored, right=null",
        "left=last, right=null",
    ]
    with pytest.raises(RuntimeError, match="finished"):
        make_job().run_available()


def test_rekey_job_streams_input_stops_on_request_and_can_be_reset(
    spark, tmp_path, store, feed
):
    intermediate = store.topic("through", SOURCE_HEADERS)
    output = store.topic("output", SOURCE_HEADERS)
    queries = RekeyJob(spark, tmp_path / "state", feed, intermediate, output).start(
        "100 milliseconds"
    )
    feed.add(make_records(*((value, 0) for value in "ABAABCCAB")))
    for query in queries:
        query.processAllAvailable()
    stop_event = threading.Event()
    stop_event.set()
    follow(queries, stop_event)
    assert not spark.streams.active

    job = RekeyJob(spark, tmp_path / "state", feed, intermediate, output)
    for step, expected in (
        (job.run_available, "AAAABBBCC"),
        (job.reset, ""),
        (job.run_available, "AAAABBBCC"),
    ):
        step()
        assert (
            "".join(sorted(row.rec_key for row in collect_rows(output.read())))
            == expected
        )


def test_replayed_batch_is_not_double_counted(spark, tmp_path, feed):
    job = CountByValueJob(spark, tmp_path / "state", feed, tmp_path / "counts")
    feed.add(make_records(("a", 0), ("a", None), (None, 0)))
    run_and_crash_before_commit(job)
    feed.add(make_records(("a", 0), ("", 0), first_offset=3))
    job.run_available()
    assert to_multiset(job.read()) == Counter([("a", 3), ("", 1)])


def test_stale_records_do_not_overwrite_newer_values_or_tombstones(
    spark, tmp_path, feed
):
    job = LatestByKeyJob(spark, tmp_path / "state", feed, tmp_path / "latest")
    stale = [Record(0, 0, "changed", "old", 9, 0), Record(0, 1, "deleted", "old", 9, 0)]
    for records in (
        stale,
        [Record(0, 2, "changed", "new", 1, 5), Record(0, 3, "deleted", None, 1, 5)],
        stale,
    ):
        feed.add(records)
        job.run_available()
    assert to_multiset(job.read().select("rec_key", "rec_value")) == Counter(
        [("changed", "new")]
    )


def test_ingest_deduplicates_refetched_offsets(spark, tmp_path):
    feed = FileStreamFeed(spark, tmp_path / "feed", SCHEMAS["wire_records"])
    job = WireIngestJob(
        spark, tmp_path / "state", feed, tmp_path / "records", tmp_path / "quarantine"
    )
    # The malformed key is synthetic test data.
    fetched = [("t", 0, 0, b"k", b"v", 5), ("t", 0, 1, b"\xff", b"v", 5)]
    feed.add(fetched)
    run_and_crash_before_commit(job)
    feed.add([*fetched, ("t", 0, 2, None, b"", 6)])
    job.run_available()
    assert to_multiset(job.records()) == Counter(
        [("t", 0, 0, "k", "v", 5), ("t", 0, 2, None, "", 6)]
    )
    assert to_multiset(job.quarantined()) == Counter([(*fetched[1], "bad_key")])


def test_ingest_reads_only_batches_with_overlapping_offsets(spark, tmp_path):
    def make_wire_records(offsets):
        start_offsets = [("t", 0, 0), ("t", 1, 1 << 40), ("u", 0, 500)]
        return [
            (topic, partition, start + delta, b"k", b"v", 5)
            for topic, partition, start in start_offsets
            for delta in offsets
        ]

    feed = FileStreamFeed(spark, tmp_path / "feed", SCHEMAS["wire_records"])
    table_paths = (tmp_path / "records", tmp_path / "bad")
    job = WireIngestJob(spark, tmp_path / "state", feed, *table_paths)
    for offsets in ([0, 1], [2, 4]):
        feed.add(make_wire_records(offsets))
        job.run_available()
    # A second job takes over the tables. It refetches one offset, backfills a gap and ingests a new offset.
    second_feed = FileStreamFeed(spark, tmp_path / "later", SCHEMAS["wire_records"])
    second_feed.add(make_wire_records([2, 3, 5]))
    with unreadable(table_paths[0].glob(f"{job.run_id}-0/part-*")):
        WireIngestJob(
            spark, tmp_path / "other state", second_feed, *table_paths
        ).run_available()
    assert to_multiset(job.records()) == Counter(
        (*row[:3], "k", "v", 5) for row in make_wire_records(range(6))
    )


def test_storm_spanning_restarts_raises_one_alert(spark, tmp_path, feed):
    job = StormAlertJob(spark, tmp_path / "state", feed, tmp_path / "alerts")
    feed.add(make_records(*[("a", None)] * 6))
    job.run_available()
    feed.add(make_records(*[("a", None)] * 6, first_offset=6))
    run_and_crash_before_commit(job)
    feed.add(make_records(*[("a", None)] * 20, first_offset=12))
    job.run_available()
    assert to_multiset(job.alerts()) == Counter([(0, 9, "a", 9)])


def test_storm_onsets_match_brute_force(spark, any_groups):
    rng, records = random.Random(4), []
    for _ in range(900):
        value = rng.choice([None, "a", "a", "b"])
        arrival = rng.randrange(-1500, 1500) * 10_000
        for _ in range(rng.choice([1] * 12 + [2, 3, 15])):
            records.append(
                Record(rng.randrange(3), len(records), None, value, None, arrival)
            )
    expected = brute_force.storm_onsets(records, threshold=4, window=100_000)
    assert len(expected) > 50
    assert to_multiset(
        find_storm_onsets(create_df(spark, records), StormRule(4, 100_000))
    ) == Counter(expected)
