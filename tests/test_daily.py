from collections import Counter
from datetime import date

import pytest

from echoless import CleanTable, IdRegistry
from echoless.functions.time import DAY_MS, HOUR_MS
from echoless.jobs import daily
from echoless.jobs.resume import load_ledger, resume_from_ledger
from echoless.plans.dedup import seen_id_ledger
from tests.support import Record, to_multiset, create_df, make_records, collect_rows

DAYS = [date(1970, 1, day) for day in (1, 2, 3)]
LOG = [
    Record(0, 0, "k", "replayed", 0, 0),
    Record(0, 1, None, "at midnight", DAY_MS - 150_000, DAY_MS - 1),
    Record(1, 0, "k", "at midnight", DAY_MS, DAY_MS),
    Record(1, 1, "k", "fresh", None, DAY_MS + 5),
    Record(1, 2, "k", "replayed", 150_000, 2 * DAY_MS),
]


def get_daily_batch(spark, day_index):
    return DAYS[day_index], create_df(
        spark, [record for record in LOG if record.arrived_ts // DAY_MS == day_index]
    )


def test_failed_load_resumes_from_first_incomplete_day(spark, tmp_path, monkeypatch):
    log_df = create_df(spark, LOG)
    table = CleanTable(spark, tmp_path)
    table.load_day(*get_daily_batch(spark, 0))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily, "drop_duplicates", lambda *_: 1 / 0)
        table.load(log_df)
    assert {row.load_date for row in collect_rows(table.read())} == {DAYS[0]}

    table.load(log_df)
    table.load_day(*get_daily_batch(spark, 1))
    assert to_multiset(table.read()) == Counter(
        [(*LOG[0], DAYS[0]), (*LOG[1], DAYS[0]), (*LOG[3], DAYS[1])]
    )
    with pytest.raises(ValueError, match="later day"):
        table.load_day(date(1969, 12, 31), log_df.limit(0))


def test_load_prunes_observation_partitions_outside_dedup_window(spark, tmp_path):
    table = CleanTable(spark, tmp_path)
    table.load_day(
        DAYS[0], create_df(spark, make_records(("a", HOUR_MS), ("a", 5 * DAY_MS)))
    )
    # Corrupt this day's partition so the load fails if it reads it.
    next(tmp_path.glob("sightings/*/event_day=5/part-*")).write_bytes(b"not parquet")
    table.load_day(
        DAYS[1],
        create_df(spark, make_records(("a", HOUR_MS), ("b", HOUR_MS), first_offset=2)),
    )
    assert sorted(row.offset_no for row in collect_rows(table.read())) == [0, 1, 3]


def test_registry_merge_is_order_independent_and_idempotent(spark, tmp_path):
    registry = IdRegistry(spark, tmp_path)
    for day_index in (2, 0, 1, 0):
        registry.merge_day(*get_daily_batch(spark, day_index))
    assert to_multiset(registry.read().drop("arrived_ts")) == Counter(
        [
            ("replayed", 0, 0, "k", 0, 150_000, 2),
            ("at midnight", 0, 1, None, DAY_MS - 150_000, DAY_MS, 2),
            ("fresh", 1, 1, "k", None, None, 1),
        ]
    )


def test_saved_ledger_contains_retained_observations(spark, awkward_folder, tmp_path):
    retained_df = seen_id_ledger(spark, awkward_folder, tmp_path / "ledger").filter(
        "retained"
    )
    assert to_multiset(load_ledger(spark, tmp_path / "ledger")) == to_multiset(
        retained_df.select("event_id", "partition_no", "seen_ts")
    )


def test_updated_ledger_excludes_expired_observations(spark, tmp_path):
    observations = [("expires", 0, 0), ("idle partition", 1, 0), ("a", 0, HOUR_MS)]
    observations = create_df(
        spark, observations, "rec_value string, partition_no int, event_ts timestamp"
    )
    log_df = create_df(
        spark, make_records(("a", HOUR_MS), ("b", HOUR_MS + 1), ("expires", 0))
    )
    deduped_df = resume_from_ledger(
        log_df, observations, tmp_path / "survivors", tmp_path / "ledger"
    )
    assert sorted(row.rec_value for row in collect_rows(deduped_df)) == ["b", "expires"]
    assert to_multiset(load_ledger(spark, tmp_path / "ledger")) == Counter(
        [("idle partition", 1, 0), ("a", 0, HOUR_MS), ("b", 0, HOUR_MS + 1)]
    )
