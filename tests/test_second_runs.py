"""End-to-end tests that rerun jobs on the same work folder after new input arrives."""

from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from echoless import TopicStore
from echoless.model import SEND_HEADERS
from echoless.plans import jobs, streams
from echoless.settings import ROWS_PER_BATCH_KEY
from echoless.sources.tables import SCHEMAS
from tests.support import FileStreamFeed, Record, to_multiset, collect_rows, setting

RESUMABLE_JOBS = {
    "dedup": jobs.dedup_job,
    "join": jobs.join_job,
    "rekey": partial(jobs.rekey_job, reset=False),
    "count": streams.count_by_key,
}


def table(spark, folder, name):
    return FileStreamFeed(spark, folder / f"{name}.parquet", SCHEMAS[name])


def records(offsets):
    return [
        Record(0, offset, "k", f"v{offset // 3}", 1000 * offset, offset)
        for offset in offsets
    ]


@pytest.mark.slow
@pytest.mark.parametrize("rows_per_batch", [6, 1000])
@pytest.mark.parametrize("query", RESUMABLE_JOBS.values(), ids=RESUMABLE_JOBS)
def test_rerun_processes_new_input_files(spark, tmp_path, query, rows_per_batch):
    folder = tmp_path / "some tables"
    folder.mkdir()
    logs = [
        table(spark, folder, name) for name in ("input_log", "left_log", "right_log")
    ]
    for log in logs:
        log.add(records(range(8 if log is logs[0] else 4)))
    with setting(spark, ROWS_PER_BATCH_KEY, rows_per_batch):
        first = to_multiset(query(spark, folder, tmp_path / "work"))
        for log in logs[:2]:
            log.add(records(range(8, 12)))
        second = to_multiset(query(spark, folder, tmp_path / "work"))
    assert first != second == to_multiset(query(spark, folder))


def test_late_transaction_commit_adds_no_duplicates(spark, tmp_path):
    sends = table(spark, tmp_path, "producer_sends")
    txn_calls = table(spark, tmp_path, "txn_calls")
    sends.add([(1, 0, 7, "input", "k", "v0", 0), (1, 1, 7, "input", "k", "late", 0)])
    sends.add(
        [
            (2, seq_no, None, "input", "k", f"v{seq_no}", 1000 + seq_no * 10**7)
            for seq_no in range(6)
        ]
    )
    txn_calls.add([(7, "begin", 0)])
    with setting(spark, ROWS_PER_BATCH_KEY, 3):
        first = to_multiset(jobs.publish_dedup_job(spark, tmp_path, tmp_path / "work"))
        assert len(list(tmp_path.glob("work/state/run=0/changelog/batch=*"))) == 2
        txn_calls.add([(7, "commit", 1)])
        second = to_multiset(jobs.publish_dedup_job(spark, tmp_path, tmp_path / "work"))
    assert first.total() == 6 and second == first + Counter([(1, 1, "k", "late", 0)])


def test_matching_record_published_days_later_is_joined_and_has_receipt(
    spark, tmp_path, monkeypatch
):
    sends = table(spark, tmp_path, "producer_sends")
    work_dir = tmp_path / "work"
    sends.add([(1, 0, None, "left", "k", "l", 0)])
    with monkeypatch.context() as patch:
        patch.setattr(F, "current_timestamp", lambda: F.timestamp_millis(F.lit(0)))
        assert jobs.publish_join_job(spark, tmp_path, work_dir).isEmpty()
    sends.add([(2, 0, None, "right", "k", "r", 9)])
    assert collect_rows(jobs.publish_join_job(spark, tmp_path, work_dir)) == [
        (1, 0, 2, 0, "k", "left=l, right=r", 9)
    ]

    receipts = pq.read_table(work_dir / "receipts", partitioning=None)
    published = (
        TopicStore(spark, work_dir / "topics")
        .read(SEND_HEADERS)
        .filter("topic <> 'joined'")
    )
    assert len(receipts) == 2 and to_multiset(receipts) == to_multiset(
        published.select(receipts.column_names)
    )
