import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from echoless import (
    PARTITION_RULE,
    DedupRule,
    drop_duplicates,
    flag_duplicates,
    with_verdicts,
)
from echoless.operators.dedup import (
    get_latest_observations,
    get_lookup_bounds,
    filter_retained_observations,
    to_observations,
    prune_observations,
)
from echoless.operators.dedup_reports import sweep_windows
from tests import brute_force
from tests.brute_force import position
from tests.support import Record, to_multiset, create_df, make_records, collect_rows


def deduplicated_offsets(spark, records, rule=DedupRule()):
    return sorted(
        row.offset_no
        for row in collect_rows(drop_duplicates(create_df(spark, records), rule))
    )


def make_dense_log(seed, size=1500):
    """Generate records with negative and positive timestamps and delays from zero to well past the tested retention."""
    rng = random.Random(seed)
    records = []
    for offset in range(size):
        arrived_ts = offset // 4 - 150
        value = rng.choice([None, *["hot"] * 6, *"aabbcdefghij"])
        event_ts = rng.choice(
            [None, *[-40] * 2, *[arrived_ts - rng.randrange(130)] * 20]
        )
        records.append(
            Record(rng.randrange(2), offset, "k", value, event_ts, arrived_ts)
        )
    return records


def test_keeps_first_record_per_id(spark):
    records = make_records(
        *((value, 1000 * second) for second, value in enumerate("ABAABCCAB"))
    )
    assert deduplicated_offsets(spark, records) == [0, 1, 5]


@pytest.mark.parametrize(
    "times, window_ms, kept",
    [
        pytest.param(
            [0, 150_000, 300_001], 300_000, [0, 2], id="the bound is inclusive"
        ),
        pytest.param([0, 240_000], 300_000, [0, 1], id="the reach is half the window"),
        pytest.param(
            range(0, 9_000_000, 100_000),
            300_000,
            [0],
            id="dropped records extend the window",
        ),
        pytest.param([100_000, 0], 300_000, [0], id="the first arrival wins"),
        pytest.param(
            [0, 300_000, 150_000], 300_000, [0, 1], id="a later record retracts nothing"
        ),
        pytest.param(
            [0, 1_000_000, 10_000], 300_000, [0, 1], id="older sightings still count"
        ),
        pytest.param(
            [0, 300_002, 150_001],
            300_000,
            [0, 1, 2],
            id="sightings on both sides need not match",
        ),
        pytest.param([0, 3], 5, [0, 1], id="an odd window is shorter behind"),
        pytest.param([3, 0], 5, [0], id="an odd window is longer ahead"),
        pytest.param([5, 5, 4, 6], 1, [0, 3], id="the smallest window"),
    ],
)
def test_window_semantics_for_single_id(spark, times, window_ms, kept):
    assert (
        deduplicated_offsets(
            spark,
            make_records(*(("id", ts) for ts in times)),
            DedupRule(window_ms=window_ms),
        )
        == kept
    )


def test_only_null_ids_and_timestamps_bypass_dedup(spark):
    records = make_records(
        (None, 0), (None, 0), ("", 0), ("", 0), ("a", None), ("a", None), ("a", 0)
    )
    assert deduplicated_offsets(spark, records) == [0, 1, 2, 4, 5, 6]


def test_forwards_late_records_beyond_retention(spark):
    records = make_records(("clock", 7_200_000), ("late", 0), ("late", 1000))
    assert deduplicated_offsets(spark, records, PARTITION_RULE) == [0, 1, 2]
    assert deduplicated_offsets(spark, records) == [0, 1]


@pytest.mark.parametrize(
    "settings", [{"window_ms": 0}, {"retention_ms": -1}, {"arrival_time": "arrived_ts"}]
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError):
        DedupRule(**settings)


def test_sweep_of_odd_and_even_windows_matches_brute_force(spark, any_groups):
    records = make_dense_log(seed=3, size=600)
    windows = [1, 2, 3, 4, 5, 8, 21, 60, 2**32 - 1]
    expected = Counter()
    for window_ms in windows:
        n_dropped = Counter(
            brute_force.classify_records(
                records, DedupRule(window_ms=window_ms)
            ).values()
        )["dropped"]
        expected[window_ms, len(records) - n_dropped, n_dropped] += 1
    assert to_multiset(sweep_windows(create_df(spark, records), windows)) == expected
    assert to_multiset(sweep_windows(create_df(spark, []), [7, 1, 7])) == {
        (1, 0, 0): 1,
        (7, 0, 0): 1,
    }


def test_supports_composite_ids_and_map_payloads(spark, any_groups):
    df = spark.range(60).select(
        F.col("id").alias("n"),
        F.struct(F.col("id") % 2, F.lit(None).cast("int")).alias("pair"),
        F.lit(5).alias("ms"),
    )
    rule = DedupRule(event_id="pair", time="ms", order=("n",))
    deduped_rows = drop_duplicates(
        df.withColumn("payload", F.create_map("n", "n")), rule
    ).collect()
    assert sorted(list(row.payload.items()) for row in deduped_rows) == [
        [(0, 0)],
        [(1, 1)],
    ]


def test_keeps_one_copy_of_identical_rows(spark):
    df = spark.range(240).selectExpr("id % 6 AS n", "0 AS ms")
    deduped_df = drop_duplicates(df, DedupRule(event_id="n", time="ms", order=("n",)))
    assert sorted(row.n for row in deduped_df.collect()) == list(range(6))


@pytest.mark.parametrize("window_ms", [1, 2, 7, 20])
def test_duplicate_flags_match_brute_force(spark, any_groups, window_ms):
    records = make_dense_log(window_ms)
    rule = DedupRule(window_ms=window_ms)
    flags = {
        position(row): row.is_duplicate
        for row in collect_rows(flag_duplicates(create_df(spark, records), rule))
    }
    assert flags == {
        pos: verdict == "dropped"
        for pos, verdict in brute_force.classify_records(records, rule).items()
    }


EXPIRING_RULES = {
    "partition clock": DedupRule(window_ms=41).per_partition().expiring(60),
    "shared clock shorter than the window": DedupRule(window_ms=90).expiring(25),
    "arrival": DedupRule(window_ms=21).expiring(9, arrival_time="arrived_ts"),
}


@pytest.mark.parametrize("rule", EXPIRING_RULES.values(), ids=EXPIRING_RULES)
def test_verdicts_match_brute_force(spark, any_groups, rule):
    records = make_dense_log(rule.window_ms)
    expected = brute_force.classify_records(records, rule)
    assert set(expected.values()) == {"bypassed", "new", "dropped", "expired"}
    verdicts_df = with_verdicts(create_df(spark, records), rule).select(
        "partition_no", "offset_no", "verdict"
    )
    assert to_multiset(verdicts_df) == Counter(
        (*pos, verdict) for pos, verdict in expected.items()
    )


@pytest.mark.parametrize("rule", EXPIRING_RULES.values(), ids=EXPIRING_RULES)
def test_dedup_with_pruned_state_matches_full_history(spark, any_groups, rule):
    records = brute_force.sort_by_arrival(make_dense_log(seed=3, size=530), rule.order)
    history_df = create_df(spark, records[:500])
    batch_df = create_df(spark, records[500:])
    retained_df = filter_retained_observations(to_observations(history_df, rule), rule)
    bounds = get_lookup_bounds(batch_df, rule)
    state_df = prune_observations(
        retained_df.filter(bounds.covers(retained_df, rule.time)), bounds, rule
    )
    state_df = (
        state_df.unionByName(get_latest_observations(retained_df, rule))
        if rule.has_clock
        else state_df
    )
    expected = brute_force.classify_records(records, rule)
    assert to_multiset(drop_duplicates(batch_df, rule, state_df)) == Counter(
        record for record in records[500:] if expected[position(record)] != "dropped"
    )


def test_retention_when_scope_count_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("echoless.operators.dedup.MAX_BROADCAST_CLOCKS", 1)
    rule = DedupRule().within("rec_key").expiring(10)
    records = make_records(("a", 0), ("b", 10), ("c", 20), key=None) + make_records(
        ("a", 0), partition=1
    )
    retained_df = filter_retained_observations(
        to_observations(create_df(spark, records), rule), rule
    )
    assert to_multiset(retained_df) == Counter(
        [("b", None, 10), ("c", None, 20), ("a", "k", 0)]
    )
