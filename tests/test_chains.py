"""Tests for operators whose results depend on arbitrarily long chains of records."""

import random
from collections import Counter

import pytest

from echoless import DedupRule, drop_duplicates_of_kept
from echoless.operators.graph import connected_components
from echoless.operators.lineage import trace_duplicates
from echoless.plans.dedup import dedup_without_refresh
from tests import brute_force
from tests.support import (
    Record,
    to_multiset,
    create_df,
    make_records,
    collect_rows,
    read_stored_rows,
)


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_dedup_without_refresh_matches_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = brute_force.deduplicate_without_refresh(
        read_stored_rows(folder, "input_log"), reach=150_000
    )
    assert to_multiset(dedup_without_refresh(spark, folder)) == Counter(
        record[:5] for record in expected
    )


def test_dedup_without_refresh_handles_ascending_descending_and_random_order(spark):
    rng = random.Random(5)
    step_ms = 100_000
    records = []
    for id_index in range(120):
        direction = rng.choice([1, -1])
        max_jitter = rng.choice([0, 3, 12, 1000])
        pivot = rng.randrange(-150, 150)
        for _ in range(rng.choice([20, 60, 200])):
            tick = rng.randrange(-100, 100)
            arrival = direction * abs(tick - pivot) + rng.randint(0, max_jitter)
            records.append(
                Record(0, len(records), None, f"id {id_index}", tick * step_ms, arrival)
            )
    deduped_df = drop_duplicates_of_kept(
        create_df(spark, records), DedupRule(window_ms=10 * step_ms)
    )
    assert to_multiset(deduped_df) == Counter(
        brute_force.deduplicate_without_refresh(records, reach=5 * step_ms)
    )


def test_dedup_without_refresh_handles_hot_id_in_split_blocks(spark, tiny_groups):
    rng = random.Random(7)
    ticks = [rng.randrange(-400, 400) for _ in range(300)]
    records = make_records(
        *(("busy", tick * 30_000 + rng.choice([-1, 0, 0, 1])) for tick in ticks)
    )
    deduped_df = drop_duplicates_of_kept(create_df(spark, records))
    assert to_multiset(deduped_df) == Counter(
        brute_force.deduplicate_without_refresh(records, reach=150_000)
    )


def test_dedup_without_refresh_requires_symmetric_window(spark):
    with pytest.raises(ValueError):
        drop_duplicates_of_kept(create_df(spark, []), DedupRule(window_ms=5))


def test_traces_lineage_of_long_duplicate_chain(spark):
    records = make_records(*(("id", 100_000 * step) for step in range(700)))
    assert to_multiset(trace_duplicates(create_df(spark, records))) == Counter(
        (0, n, 0, n - 1, 0, 0, n) for n in range(1, 700)
    )


def test_connected_components_of_chain_star_and_pairs(spark, any_groups):
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(60)]
    edges += [("star hub", f"star {n}") for n in range(80)] + [
        ("star 1", "star 2"),
        ("star 3", "star 3"),
    ]
    edges += [(f"pair{n} a", f"pair{n} b") for n in range(10)]
    labels = collect_rows(
        connected_components(create_df(spark, edges, "a string, b string"))
    )
    assert sorted(row.node for row in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    subgraph_components = {(row.node.split()[0], row.component) for row in labels}
    assert (
        len(subgraph_components)
        == len({component for _, component in subgraph_components})
        == 12
    )
