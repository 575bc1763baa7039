"""Tests for query plan shape and skew handling: no single task receives an entire hot key."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from echoless import PARTITION_RULE, DedupRule
from echoless.operators.comparison import partition_for_comparison, with_time_columns
from echoless.operators.dedup_reports import sweep_windows
from echoless.operators.positions import lag_by_group
from echoless.operators.running import with_running_aggregates
from echoless.operators.skew import find_hot_keys, salted_lookup_join, prefilter_by_hash
from echoless.operators.sliding import (
    LookbackFilter,
    with_isolated_flag,
    with_sliding_minima,
)
from echoless.plans import dedup, delivery, joins
from echoless.settings import ROWS_PER_GROUP_KEY
from tests.support import to_multiset, run_sql, setting

N_ROWS = 60_000


@pytest.fixture
def many_tasks(spark):
    """Use 500-row groups and 32 shuffle partitions, with AQE coalescing and automatic broadcast joins disabled."""
    with (
        setting(spark, ROWS_PER_GROUP_KEY, 500),
        setting(spark, "spark.sql.shuffle.partitions", 32),
        setting(spark, "spark.sql.adaptive.enabled", False),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        yield


def max_task_share(df, column):
    """Return the fraction of rows in the largest task of the stage that computes ``column``."""
    task_counts = (
        df.select(F.spark_partition_id().alias("task"), column)
        .groupBy("task")
        .agg(F.count("*"), F.max(column))
    )
    sizes = [size for _, size, _ in task_counts.collect()]
    return max(sizes) / sum(sizes)


def max_task_rows(df):
    """Return the row count of the largest task in the final stage."""
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "value, time",
    [
        ("'hot'", "id * 10000"),
        ("'hot'", "id * 100"),
        ("'hot'", "0"),
        ("'hot'", "id % 300"),
        ("NULL", "0"),
    ],
    ids=str,
)
def test_hot_id_is_distributed_across_tasks(spark, many_tasks, value, time):
    rule = DedupRule(order=("id",))
    log = spark.range(N_ROWS).selectExpr(
        "id",
        f"IF(id % 3 = 0, {value}, string(id)) AS rec_value",
        f"IF(id % 3 = 0, {time}, id) AS event_ts",
    )
    assert (
        max_task_share(
            partition_for_comparison(with_time_columns(log, rule), rule), "_home"
        )
        < 0.1
    )


def test_running_aggregates_distribute_skewed_partition_with_large_gaps(
    spark, many_tasks
):
    df = spark.range(N_ROWS).selectExpr(
        "IF(id % 3 = 0, NULL, id % 12) AS part", "id * IF(id < 9, 1, 1L << 40) AS at"
    )
    totals = with_running_aggregates(
        df, ["part"], ["at"], n=("sum", F.lit(1)), most=("max", F.hash("at"))
    )
    window = (
        Window.partitionBy("part")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert to_multiset(totals) == to_multiset(
        df.select("*", F.count("*").over(window), F.max(F.hash("at")).over(window))
    )
    assert max_task_share(totals, "n") < 0.15


def test_salted_lookup_join_distributes_hot_key(spark, many_tasks):
    df = spark.range(N_ROWS).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    assert len(find_hot_keys(df, ["key"]).slices) == 1
    joined = salted_lookup_join(
        df, spark.range(N_ROWS).selectExpr("id AS key", "-id AS found"), ["key"], ["id"]
    )
    assert joined.filter("found = -key").count() == N_ROWS
    assert max_task_share(joined, "found") < 0.1


def test_hash_prefilter_is_skipped_above_broadcast_limit(spark, tiny_groups):
    df = spark.range(1000)
    assert prefilter_by_hash(df, F.col("id"), spark.range(120), 120).count() == 120
    assert prefilter_by_hash(df, F.col("id"), spark.range(121), 121) is df


def test_lookback_filter_prunes_state_to_dense_time_ranges_and_late_record_keys(
    spark, tiny_groups
):
    state = spark.range(3000).selectExpr(
        "id % 1000 AS key", "(id DIV 1000) * 3600000 + 50 AS _ms"
    )
    on_time = state.filter("_ms > 7200000 AND key < 500")
    late = state.filter("_ms = 50 AND key = 7")
    pruned = LookbackFilter(on_time.union(late), ["key"], 5, 5).narrow(state)
    assert to_multiset(pruned) == to_multiset(state.filter("_ms > 7200000").union(late))


def test_consumer_lag_matches_sql_above_broadcast_limit(
    spark, awkward_folder, tiny_groups, monkeypatch
):
    monkeypatch.setattr("echoless.operators.positions.MAX_BROADCAST_MARKS", 2)
    assert to_multiset(delivery.consumer_lag(spark, awkward_folder)) == to_multiset(
        run_sql(awkward_folder, delivery.GROUP_LAG_SQL)
    )


def test_dedup_plan_has_one_scan_one_shuffle_and_no_python_udfs(
    spark, sample_folder, capsys
):
    plan = get_query_plan(dedup.dedup_window(spark, sample_folder), capsys)
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert "Python" not in plan


def test_sweep_plan_has_three_sorts_regardless_of_window_count(spark, capsys):
    log = spark.range(100).selectExpr("id", "id % 7 AS rec_value", "id AS event_ts")
    plan = get_query_plan(
        sweep_windows(log, range(1, 13), DedupRule(order=("id",))), capsys
    )
    assert re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE).count("Sort") == 3


@pytest.mark.parametrize("n_rows", [N_ROWS // 4, N_ROWS])
def test_task_size_stays_bounded_when_rows_will_be_replicated(spark, n_rows):
    rule = DedupRule(order=("id",))
    log = spark.range(n_rows).selectExpr(
        "id", "id DIV 2 AS rec_value", "id + 3600000 AS event_ts"
    )
    with setting(spark, ROWS_PER_GROUP_KEY, 1000), setting(
        spark, "spark.sql.shuffle.partitions", 4
    ):
        assert (
            max_task_rows(
                partition_for_comparison(with_time_columns(log, rule), rule, repeats=5)
            )
            < 1500
        )


@pytest.mark.parametrize("rows_per_id", [2, N_ROWS], ids=["many ids", "one busy id"])
@pytest.mark.parametrize("n_rows", [N_ROWS // 4, N_ROWS])
def test_sliding_minima_task_size_stays_bounded_as_event_rate_grows(
    spark, n_rows, rows_per_id
):
    step_ms = 6_000_000 // n_rows
    events = spark.range(n_rows).selectExpr(
        "id", f"id DIV {rows_per_id} AS key", f"id * {step_ms} AS _ms"
    )
    expected_min = f"greatest(key * {rows_per_id}, id - {5000 // step_ms})"
    with setting(spark, ROWS_PER_GROUP_KEY, 1000), setting(
        spark, "spark.sql.shuffle.partitions", 4
    ):
        minima = with_sliding_minima(
            with_isolated_flag(events, ["key"], 5000, 5000), ["key"], 5000, 5000, "id"
        )
        assert minima.filter(f"_least_before = {expected_min}").count() == n_rows
        assert max_task_rows(minima) < 5000


def test_join_prunes_scans_and_includes_time_bucket_in_join_key(
    spark, sample_folder, capsys
):
    plan = get_query_plan(joins.join_logs(spark, sample_folder), capsys)
    assert "arrived_ts" not in plan
    assert plan.count("IsNotNull(rec_key)") == 2
    assert re.search(r"Left keys \[2\]: \[_cell#\d+L, rec_key#", plan)


@pytest.mark.parametrize(
    "time",
    [
        "ms",
        "timestamp_millis(ms)",
        "timestampadd(MILLISECOND, ms, TIMESTAMP_NTZ '1970')",
    ],
)
def test_lookback_filter_is_pushed_down_to_parquet(spark, tmp_path, capsys, time):
    spark.range(100).selectExpr("id * 300000 AS ms", f"{time} AS at").write.parquet(
        f"{tmp_path}/state"
    )
    state = spark.read.parquet(f"{tmp_path}/state")
    lookback = LookbackFilter(
        spark.range(2).selectExpr("id AS key", "id * 6000000 + 10 AS _ms"),
        ["key"],
        5,
        5,
    )
    pruned = state.filter(lookback.covers(state, "at")).select("ms")
    assert sorted(to_multiset(pruned)) == [(0,), (300_000,), (6_000_000,), (6_300_000,)]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(at,", get_query_plan(pruned, capsys)
    )


def test_retention_rule_with_hot_ids_is_planned_from_one_scan(
    spark, many_tasks, capsys
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    log = spark.range(N_ROWS).mapInArrow(count_rows, "id long")
    log = log.selectExpr(
        "0 AS partition_no",
        "id AS offset_no",
        "IF(id % 3 = 0, 0, id) AS rec_value",
        "7 AS event_ts",
    )
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_query_plan(
            partition_for_comparison(
                with_time_columns(log, PARTITION_RULE), PARTITION_RULE
            ),
            capsys,
        ),
        re.M,
    )
    assert rows_read.value == N_ROWS
    assert operators.count("Range") <= 3 and operators.count("Exchange") <= 5


def test_duplicates_on_both_sides_do_not_cause_join_explosion(spark, tmp_path):
    for side in ("left", "right"):
        duplicates = spark.range(100_000).selectExpr(
            *(
                "int(id % 12) AS partition_no",
                "id AS offset_no",
                "'k' AS rec_key",
                f"'{side}' AS rec_value",
            ),
            *("timestamp_millis(5) AS event_ts", "timestamp_millis(id) AS arrived_ts"),
        )
        duplicates.write.parquet(f"{tmp_path}/{side}_log.parquet")
    assert to_multiset(joins.join_then_dedup(spark, tmp_path)) == {
        (0, 0, 0, 0, "k", "left=left, right=right", 5): 1
    }


def test_consumer_lag_supports_large_partition_counts(spark):
    log = spark.range(10_001).selectExpr(
        "int(id) AS partition_no", "id AS offset_no", "timestamp(0) AS arrived_ts"
    )
    commits = spark.sql(
        "SELECT 0L AS commit_no, 'g' AS group_name, 0 AS partition_no, 1L AS next_offset"
    )
    assert tuple(
        lag_by_group(log, commits).selectExpr("count(*)", "sum(n_waiting)").first()
    ) == (10_001, 10_000)
