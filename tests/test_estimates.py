"""Compare approximate and learned results with exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest

from echoless import DedupRule
from echoless.functions.time import DAY_MS
from echoless.operators import sketches
from echoless.operators.learning import estimate_dedup_window
from echoless.plans import profiles
from tests import brute_force
from tests.brute_force import is_usable, position
from tests.support import (
    to_multiset,
    create_df,
    make_records,
    collect_rows,
    read_stored_rows,
)


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def arrival_date(record):
    return date(1970, 1, 1) + timedelta(days=record.arrived_ts // DAY_MS)


def make_numbered_log(spark, start, end, value_expr="id"):
    columns = f"string({value_expr}) AS rec_key", f"string({value_expr}) AS rec_value"
    return spark.range(start, end).selectExpr(
        *columns, "timestamp_millis(0) AS event_ts", "event_ts AS arrived_ts"
    )


def test_approx_distinct_ids_within_tolerance(spark, folder):
    ids_by_label = defaultdict(list)
    for record in read_stored_rows(folder, "input_log"):
        if record.rec_value is not None:
            for label in (str(arrival_date(record)), "all"):
                ids_by_label[label].append(record.rec_value)
    assert {
        label: counts
        for label, *counts in collect_rows(profiles.approx_distinct_ids(spark, folder))
    } == {
        label: [len(ids), pytest.approx(len(set(ids)), rel=0.05)]
        for label, ids in ids_by_label.items()
    }


def test_approx_key_overlap_within_tolerance(spark, folder):
    keys_by_day = defaultdict(lambda: (set(), set()))
    for side, name in enumerate(("left_log", "right_log")):
        for record in filter(is_usable, read_stored_rows(folder, name)):
            keys_by_day[arrival_date(record)][side].add(record.rec_key)
    assert {
        day: counts
        for day, *counts in collect_rows(profiles.approx_key_overlap(spark, folder))
    } == {
        day: pytest.approx([len(a), len(b), len(a & b)], abs=0.05 * len(a | b))
        for day, (a, b) in keys_by_day.items()
    }


def test_sketches_stay_accurate_at_high_cardinality(spark):
    left_df = make_numbered_log(spark, 0, 300_000)
    right_df = make_numbered_log(spark, 200_000, 400_000)
    ((_, *counts),) = collect_rows(sketches.estimate_key_overlap(left_df, right_df))
    assert counts == pytest.approx([300_000, 200_000, 100_000], rel=0.05)
    estimates, estimates_with_duplicates = (
        {
            row.distinct_ids
            for row in collect_rows(
                sketches.estimate_distinct_ids(sketches.build_daily_id_sketches(log_df))
            )
        }
        for log_df in (
            left_df.coalesce(1),
            left_df.union(make_numbered_log(spark, 0, 100_000)),
        )
    )
    assert estimates == estimates_with_duplicates and list(estimates) == [
        pytest.approx(300_000, rel=0.05)
    ]


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    log_df = make_numbered_log(
        spark,
        0,
        400_000,
        "CASE WHEN id % 2 = 0 THEN id % 500 WHEN id < 1598 THEN -1 ELSE id END",
    )
    heavy_hitters_df = sketches.find_heavy_hitters(log_df, 0.002, value="rec_value")
    assert to_multiset(heavy_hitters_df) == Counter(
        ("value", str(item), 800, 400_000) for item in range(0, 500, 2)
    )


def test_delay_quantiles_within_rank_error_bound(spark, folder):
    rows = collect_rows(profiles.approx_delay_quantiles(spark, folder))
    assert len({(row.topic, row.per_mille) for row in rows}) == len(rows) == 12
    for row in rows:
        timestamped_records = [
            record
            for record in read_stored_rows(folder, f"{row.topic}_log")
            if record.event_ts is not None
        ]
        delays = sorted(
            record.arrived_ts - record.event_ts for record in timestamped_records
        )
        ranks = range(
            bisect_left(delays, row.delay_ms) + 1,
            bisect_right(delays, row.delay_ms) + 1,
        )
        assert row.n_timed == len(delays)
        assert (
            min(abs(rank - len(delays) * row.per_mille / 1000) for rank in ranks)
            <= 0.0005 * len(delays) + 1
        )


def test_delay_quantiles_stay_accurate_when_input_exceeds_sketch_size(spark):
    logs_df = spark.range(2_000_000).selectExpr(
        "'t' AS topic",
        "timestamp_millis(0) AS event_ts",
        "timestamp_millis(id * 7919 % 2000000) AS arrived_ts",
    )
    delays = {
        row.per_mille: row.delay_ms
        for row in collect_rows(sketches.estimate_delay_quantiles(logs_df, [500, 999]))
    }
    assert delays == pytest.approx({500: 1_000_000, 999: 1_998_000}, abs=1000)


def test_approx_dedup_is_bounded_by_exact_dedup_at_single_and_double_window(
    spark, folder
):
    records = read_stored_rows(folder, "input_log")
    exact_verdicts, wide_verdicts = (
        brute_force.classify_records(records, DedupRule(window_ms=window))
        for window in (300_000, 600_000)
    )
    allowed, required = (
        Counter(r[:5] for r in records if verdicts[position(r)] != "dropped")
        for verdicts in (exact_verdicts, wide_verdicts)
    )
    assert required <= to_multiset(profiles.approx_dedup(spark, folder)) <= allowed


def test_sample_includes_all_records_for_ten_percent_of_ids(spark, sample_folder):
    records = read_stored_rows(sample_folder, "input_log")
    sample = collect_rows(profiles.sample_by_event_id(spark, sample_folder))
    sampled_ids = {row.rec_value for row in sample}
    n_distinct_ids = len({record.rec_value for record in records} - {None})
    assert None not in sampled_ids and abs(
        len(sampled_ids) - n_distinct_ids / 10
    ) <= 1.5 * math.sqrt(n_distinct_ids)
    assert Counter(sample) == Counter(
        record for record in records if record.rec_value in sampled_ids
    )
    subset = records[::-7]
    assert to_multiset(sketches.sample_ids(create_df(spark, subset), 0.1)) == Counter(
        r for r in subset if r.rec_value in sampled_ids
    )


def test_learned_gap_threshold_minimizes_loss(spark, folder, any_groups):
    timestamps_by_event = defaultdict(set)
    for record in filter(is_usable, read_stored_rows(folder, "input_log")):
        timestamps_by_event[record.rec_key, record.rec_value].add(record.event_ts)
    gaps = np.array(
        [
            later - earlier
            for timestamps in timestamps_by_event.values()
            for earlier, later in pairwise(sorted(timestamps))
        ]
    )

    def split_log_gaps(threshold):
        return np.log(gaps[gaps <= threshold]), np.log(gaps[gaps > threshold])

    best_threshold = min(
        np.unique(gaps)[:-1],
        key=lambda threshold: sum(
            len(log_gaps) * log_gaps.var() for log_gaps in split_log_gaps(threshold)
        ),
    )
    short_log_gaps, long_log_gaps = split_log_gaps(best_threshold)
    (result,) = collect_rows(profiles.learn_dedup_window(spark, folder))
    assert result[:4] == (
        len(gaps),
        best_threshold,
        2 * best_threshold,
        len(short_log_gaps),
    )
    assert result[4:] == pytest.approx(
        (np.exp(short_log_gaps.mean()), np.exp(long_log_gaps.mean()))
    )


def test_window_estimate_is_empty_without_two_distinct_gaps(spark):
    assert (
        estimate_dedup_window(
            create_df(spark, make_records(("a", 0), ("a", 5), ("a", 5), ("a", 10)))
        ).count()
        == 0
    )


def test_learned_risk_beats_constant_baseline_on_holdout(spark, sample_folder):
    rows = collect_rows(profiles.learn_duplicate_risk(spark, sample_folder))
    baseline_rate = sum(row.n_test_duplicates for row in rows) / sum(
        row.n_test for row in rows
    )

    def log_loss(row, risk):
        return -row.n_test_duplicates * math.log(risk) - (
            row.n_test - row.n_test_duplicates
        ) * math.log(1 - risk)

    assert sum(log_loss(row, row.risk) for row in rows) < sum(
        log_loss(row, baseline_rate) for row in rows
    )
