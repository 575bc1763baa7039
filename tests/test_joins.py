import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from echoless import match_one_to_one, nearest_join, window_join
from echoless.plans.joins import join_one_to_one
from tests import brute_force
from tests.support import (
    Record,
    to_multiset,
    create_df,
    make_records,
    collect_rows,
    read_stored_rows,
)


def join(spark, left_records, right_records, operator=window_join, **options):
    return collect_rows(
        operator(
            create_df(spark, left_records), create_df(spark, right_records), **options
        )
    )


def test_join_requires_matching_keys(spark):
    left_records = make_records(("request", 0), key="4")
    assert join(spark, left_records, make_records(("reply", 10_000), key="5")) == []
    (pair,) = join(spark, left_records, make_records(("reply", 10_000), key="4"))
    assert (pair.rec_key, pair.rec_value, pair.event_ts) == (
        "4",
        "left=request, right=reply",
        10_000,
    )


def test_window_bounds_are_inclusive(spark):
    right_records = make_records(
        *(("r", ts) for ts in (699_999, 700_000, 1_300_000, 1_300_001))
    )
    assert sorted(
        pair.lag_ms
        for pair in join(spark, make_records(("l", 1_000_000)), right_records)
    ) == [-300_000, 300_000]


def test_records_with_nulls_never_match(spark):
    records = make_records(("v", 0), key=None) + make_records(
        (None, 0), ("v", None), partition=1
    )
    assert join(spark, records, records + make_records(("v", 0), partition=2)) == []


def test_duplicates_on_both_sides_produce_each_pair_once(spark, any_groups):
    pairs = join(spark, make_records(*[("l", 0)] * 30), make_records(*[("r", 5)] * 20))
    assert sorted((pair.left_offset, pair.right_offset) for pair in pairs) == [
        (left_offset, right_offset)
        for left_offset in range(30)
        for right_offset in range(20)
    ]


def test_joiner_and_window_are_configurable(spark):
    pairs = join(
        spark,
        make_records(("l", 7)),
        make_records(("r", 7), ("s", 8)),
        window_ms=0,
        joiner=F.concat,
    )
    assert [pair.rec_value for pair in pairs] == ["lr"]
    with pytest.raises(ValueError):
        join(spark, [], [], window_ms=-1)


def test_nearest_join_breaks_ties_by_earliest_time_then_lowest_position(spark):
    right_records = make_records(
        ("after", 110), ("before", 90), ("copy", 90), ("far", 50)
    )
    (pair,) = join(spark, make_records(("l", 100)), right_records, nearest_join)
    assert pair.rec_value == "left=l, right=before"


def test_one_to_one_on_sample_tables(spark, sample_folder):
    logs = (read_stored_rows(sample_folder, name) for name in ("left_log", "right_log"))
    assert to_multiset(join_one_to_one(spark, sample_folder)) == Counter(
        brute_force.one_to_one(*logs, window=300_000)
    )


def test_one_to_one_on_edge_case_tables(spark, awkward_folder, any_groups):
    logs = (
        read_stored_rows(awkward_folder, name) for name in ("left_log", "right_log")
    )
    assert to_multiset(join_one_to_one(spark, awkward_folder)) == Counter(
        brute_force.one_to_one(*logs, window=300_000)
    )


def test_one_to_one_with_ties_dense_timestamps_and_skewed_keys(spark, any_groups):
    rng = random.Random(2)
    timestamps_by_key = {
        "steady": (
            [120_000 * n for n in range(100)],
            [120_000 * n + 60_000 for n in range(100)],
        ),
        "dense": (
            rng.choices(range(-60, 60), k=150),
            rng.choices(range(-60, 60), k=130),
        ),
        "copies": ([1000] * 150 + [3000] * 5, [1500] * 170 + [0] * 3),
        "tied copies": ([1000] * 20, [900] * 14 + [1100] * 14),
        "lopsided": ([200_000 + n for n in range(300)], [0, 1]),
    }
    logs = [], []
    for key, timestamps_by_side in timestamps_by_key.items():
        for log, timestamps in zip(logs, timestamps_by_side):
            log += [
                Record(0, len(log) + index, key, "v", ts, 0)
                for index, ts in enumerate(timestamps)
            ]
    assert Counter(join(spark, *logs, match_one_to_one)) == Counter(
        brute_force.one_to_one(*logs, window=300_000)
    )


@pytest.fixture
def no_python(monkeypatch):
    def fail_on_any_batch(batches, **_):
        for batch in batches:
            raise AssertionError(f"{len(batch)} records reached Python")
        yield from ()

    monkeypatch.setattr(
        "echoless.operators.matching.match_partition", fail_on_any_batch
    )


def test_nearest_matches_without_ties_skip_python_fallback(
    spark, any_groups, no_python
):
    left_records = make_records(*(("l", 1000 * n) for n in range(20)), ("alone", 10**9))
    right_records = make_records(*(("r", 1000 * n + n % 3 - 1) for n in range(20)))
    expected = Counter(
        brute_force.one_to_one(left_records, right_records, window=300_000)
    )
    assert (
        Counter(join(spark, left_records, right_records, match_one_to_one)) == expected
    )


def test_duplicates_and_later_round_matches_skip_python_fallback(
    spark, any_groups, no_python
):
    nested_times = ([0, 20, 30], [31, 45, 70])
    duplicate_times = ([10**6] * 20 + [10**6 + 50] * 3, [10**6] * 14 + [10**6 + 9] * 8)
    left_records, right_records = (
        make_records(*(("v", ts) for ts in late + early))
        for early, late in zip(nested_times, duplicate_times)
    )
    expected = Counter(
        brute_force.one_to_one(left_records, right_records, window=300_000)
    )
    assert (
        Counter(join(spark, left_records, right_records, match_one_to_one)) == expected
    )


def test_one_to_one_on_long_chain_of_increasing_gaps(spark):
    left_records, right_records = (
        make_records(*(("v", n * n) for n in range(start, 600, 2))) for start in (0, 1)
    )
    expected = Counter(
        brute_force.one_to_one(left_records, right_records, window=300_000)
    )
    assert (
        Counter(join(spark, left_records, right_records, match_one_to_one)) == expected
    )
