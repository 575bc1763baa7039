"""Greedy one-to-one matching of two logs, smallest time difference first.

The closest pair is always adjacent in time order. Unique mutual nearest neighbours are matched with window functions,
records that share a timestamp are paired by rank, and this repeats on the remainder. That leaves ties, and chains in
which each pair depends on the previous one. For those, a task processes its sorted records with a heap of adjacent
pairs, without enumerating all candidates. A regular key is resolved in a single pass. A hot key is split into time
segments; each accepts only the pairs that no record outside the segment could invalidate, and a further pass handles
the remaining records.
"""

from functools import partial, reduce
from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoless.model import PAIR_POSITION, POSITION, RECORD
from echoless.operators.join import (
    DEFAULT_JOIN_WINDOW_MS,
    SIDES,
    IS_JOINABLE,
    validate_window,
    filter_by_partner,
)
from echoless.operators.matching_task import OUTCOME_SCHEMA, match_partition
from echoless.operators.records import union_with_label
from echoless.operators.running import (
    sample_range_bounds,
    with_range_id,
    with_running_aggregates,
)
from echoless.operators.skew import find_hot_keys, salted_lookup_join
from echoless.settings import get_rows_per_group
from echoless.sources.cache import CacheScope, IterationCheckpoint
from echoless.sources.folders import materialize

INSTANT_KEY = ("rec_key", "side", "_ms")
TIME_ORDER = ("_ms", "side", *POSITION)
# Per time direction: the sort order, the aggregate that picks the nearest timestamp, and a sentinel if there is none.
DIRECTIONS = {"next": (F.desc, F.min, 2**60), "previous": (F.asc, F.max, -(2**60))}
# Twice the space needed for the capped records at a pair's two timestamps and the two adjacent timestamps.
GROUPS_PER_SEGMENT = 8
# A chain may need one iteration per pair. Fall back to the heap once one resolves less than this share of timestamps.
MIN_PROGRESS_RATIO = 0.1


def match_one_to_one(
    left: DataFrame, right: DataFrame, window_ms: int = DEFAULT_JOIN_WINDOW_MS
) -> DataFrame:
    """Greedily select a window join's pairs, closest first, skipping any pair with an already matched record.

    Ties are broken by left position, then right position.
    """
    validate_window(window_ms)
    joinable = union_with_label(
        "side", left=left.select(*RECORD), right=right.select(*RECORD)
    ).where(IS_JOINABLE)
    records = joinable.select(
        "rec_key", "side", *POSITION, F.unix_millis("event_ts").alias("_ms")
    )
    checkpoint = IterationCheckpoint()
    with CacheScope() as cache:
        with_partner = cache.store(_with_mutual_partner(records, window_ms))
        mutual_matches = with_partner.where("side = 'left' AND _partner IS NOT NULL")
        pair_dfs = [
            materialize(
                _flatten_pairs(
                    mutual_matches.select(
                        "rec_key",
                        _record_struct("left"),
                        F.col("_partner").alias("right"),
                    )
                )
            )
        ]
        with_slots = materialize(
            _assign_pair_slots(
                with_partner.where("_partner IS NULL").drop("_partner"),
                window_ms,
                cache,
            )
        )
    left_slots, right_slots = (
        with_slots.where(f"side = '{side}'").select(
            "rec_key", "_place", _record_struct(side)
        )
        for side in SIDES
    )
    pair_dfs.append(_flatten_pairs(left_slots.join(right_slots, ["rec_key", "_place"])))
    pending = with_slots.where("_place IS NULL").select(
        *records.columns, F.timestamp_millis("_ms").alias("event_ts")
    )
    for pass_no in count():
        outcomes = materialize(
            _match_segments(pending.drop("event_ts"), window_ms, pass_no)
        )
        pair_dfs.append(outcomes.where("left_offset IS NOT NULL"))
        unresolved = outcomes.where("left_offset IS NULL")
        if unresolved.isEmpty():
            break
        pending = salted_lookup_join(
            pending,
            unresolved.select("rec_key").distinct(),
            ["rec_key"],
            POSITION,
            "left_semi",
        )
        pending = checkpoint.store(_exclude_matched(pending, pair_dfs[-1]))
        hot_timestamp_pairs = unresolved.where("left_ms IS NOT NULL")
        if not hot_timestamp_pairs.isEmpty():
            pair_dfs.append(
                materialize(
                    _match_by_rank(pending.drop("event_ts"), hot_timestamp_pairs)
                )
            )
            pending = checkpoint.store(_exclude_matched(pending, pair_dfs[-1]))
        pending = checkpoint.store(
            filter_by_partner(pending, window_ms, has_partner=True)
        )
    return reduce(DataFrame.unionByName, pair_dfs).selectExpr(
        *PAIR_POSITION, "rec_key", "right_ms - left_ms AS lag_ms"
    )


def _record_struct(side: str) -> Column:
    return F.struct(*POSITION, "_ms").alias(side)


def _flatten_pairs(pairs: DataFrame) -> DataFrame:
    """Flatten the ``left`` and ``right`` structs into side-prefixed columns."""
    fields = {"partition": "partition_no", "offset": "offset_no", "ms": "_ms"}
    columns = (
        F.col(side)[field].alias(f"{side}_{name}")
        for side in SIDES
        for name, field in fields.items()
    )
    return pairs.select("rec_key", *columns)


def _with_mutual_partner(df: DataFrame, window_ms: int) -> DataFrame:
    """Keep rows with a candidate in the window, and set the ``_partner`` struct on unique mutual nearest neighbours."""
    window_spec = Window.partitionBy("rec_key", "_range").orderBy(
        *_time_order_columns(df)
    )
    same_side, other_side = (
        {
            direction: f"IF(side = '{side}', {direction}_left, {direction}_right)"
            for direction in DIRECTIONS
        }
        for side in SIDES
    )
    has_unique_timestamp = (
        f"{same_side['previous']} < _ms AND _ms < {same_side['next']}"
    )
    gap_difference = F.expr(
        f"IF({has_unique_timestamp}, (_ms - {other_side['previous']}) - ({other_side['next']} - _ms), 0)"
    )
    is_mutual = f"_this.leaning > 0 AND _next.leaning < 0 AND _next.side <> side AND _next._ms - _ms <= {window_ms}"
    previous_partner = F.lag(F.when(F.expr(is_mutual), F.col("_this"))).over(
        window_spec
    )
    return (
        _with_neighbours(df, get_rows_per_group(df.sparkSession))
        .withColumn(
            "_this",
            F.struct(*df.drop("rec_key").columns, gap_difference.alias("leaning")),
        )
        .withColumn("_next", F.lead("_this").over(window_spec))
        .withColumn(
            "_partner",
            F.when(F.expr(is_mutual), F.col("_next")).otherwise(previous_partner),
        )
        .where(_has_partner_sql(window_ms))
        .select(*df.columns, "_partner")
    )


def _assign_pair_slots(
    records: DataFrame, window_ms: int, cache: CacheScope
) -> DataFrame:
    """Iteratively match mutually nearest timestamps, assigning both records of each pair the same ``_place``.

    ``_place`` is null for records that are still unresolved. Each iteration works on one row per key, side and
    timestamp, whose unmatched records have ranks from ``_first`` (inclusive) to ``_end`` (exclusive).
    """
    unmatched = records.groupBy(*INSTANT_KEY).agg(
        F.lit(0).cast("long").alias("_first"), F.count("*").alias("_end")
    )
    rank_ranges, n_unmatched = [], unmatched.count()
    while n_unmatched:
        with_partner = cache.store(_with_mutual_partner(unmatched, window_ms))
        matched_end = F.expr(
            "least(_end, _first + zeroifnull(_partner._end - _partner._first))"
        )
        matched = with_partner.where("_partner IS NOT NULL").withColumns(
            {"_end": matched_end, "_other": F.col("_partner._ms")}
        )
        rank_ranges.append(matched.drop("_partner"))
        unmatched = (
            with_partner.withColumn("_first", matched_end)
            .where("_first < _end")
            .drop("_partner")
        )
        n_before = n_unmatched
        n_unmatched = unmatched.count()
        if n_before - n_unmatched < MIN_PROGRESS_RATIO * n_before:
            break
    rank_ranges = reduce(
        DataFrame.unionByName,
        rank_ranges,
        unmatched.withColumn("_other", F.lit(None).cast("long")),
    )
    ranked = with_running_aggregates(
        records, INSTANT_KEY, POSITION, _rank=("sum", F.lit(1))
    )
    in_rank_range = "_first <= _rank AND _rank < _end"
    hot_keys = find_hot_keys(records, INSTANT_KEY)
    timestamps = (
        F.expr(f"IF(side = '{side}', _ms, _other) AS {side}_ms") for side in SIDES
    )
    slot = F.struct(*timestamps, F.expr("_rank - _first AS rank"))
    joined = salted_lookup_join(
        ranked,
        rank_ranges,
        INSTANT_KEY,
        POSITION,
        condition=in_rank_range,
        crowds=hot_keys,
    )
    return joined.select(
        *records.columns, F.when(F.col("_other").isNotNull(), slot).alias("_place")
    )


def _time_order_columns(df: DataFrame) -> list[str]:
    """Return the ``TIME_ORDER`` columns present in ``df``. Rows aggregated by timestamp have no position columns."""
    return [name for name in TIME_ORDER if name in df.columns]


def _match_segments(records: DataFrame, window_ms: int, pass_no: int) -> DataFrame:
    """Run one matching pass. The segment size varies by pass so that no pair always straddles a segment boundary."""
    group_rows = get_rows_per_group(records.sparkSession)
    segment_rows = (GROUPS_PER_SEGMENT + pass_no % 7) * group_rows
    return (
        _with_neighbours(records, segment_rows, most_copies=group_rows)
        .where(_has_partner_sql(window_ms))
        .sortWithinPartitions("rec_key", "_range", *TIME_ORDER)
        .mapInPandas(
            partial(match_partition, window_ms=window_ms, stretch_rows=segment_rows),
            OUTCOME_SCHEMA,
        )
    )


def _has_partner_sql(window_ms: int) -> str:
    gap_to = {
        side: f"least(_ms - previous_{side}, next_{side} - _ms)" for side in SIDES
    }
    return f"IF(side = 'left', {gap_to['right']}, {gap_to['left']}) <= {window_ms}"


def _with_neighbours(
    records: DataFrame, range_rows: int, most_copies: int | None = None
) -> DataFrame:
    """Add a ``_range`` id within each key, and each row's previous and next timestamp on both sides."""
    hot_keys = find_hot_keys(records, ["rec_key"])
    regular_records, hot_records = hot_keys.separate(records)
    null_neighbours = {
        f"{direction}_{side}": F.lit(None) for direction in DIRECTIONS for side in SIDES
    }
    df = regular_records.withColumns(
        {"_range": F.lit(0), "_hides_more": F.lit(False), **null_neighbours}
    )
    if hot_keys:
        capped = (
            _limit_duplicates(hot_records, most_copies)
            if most_copies
            else hot_records.withColumn("_hides_more", F.lit(False))
        )
        df = df.unionByName(_split_into_ranges(materialize(capped), range_rows))

    preceding_rows = Window.partitionBy("rec_key", "_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    for direction, (sort, nearest_agg, sentinel) in DIRECTIONS.items():
        for side in SIDES:
            nearest_in_range = nearest_agg(_time_for_side(side)).over(
                preceding_rows.orderBy(*map(sort, _time_order_columns(records)))
            )
            df = df.withColumn(
                f"{direction}_{side}",
                F.coalesce(nearest_in_range, f"{direction}_{side}", F.lit(sentinel)),
            )
    return df


def _split_into_ranges(records: DataFrame, range_rows: int) -> DataFrame:
    """Add a ``_range`` id, and the key's nearest timestamps before and after that range on both sides."""
    sort_columns = ["rec_key", *_time_order_columns(records)]
    n_rows = records.count()
    with_ranges = with_range_id(
        records,
        sort_columns,
        sample_range_bounds(records, sort_columns, n_rows, ceil(n_rows / range_rows)),
    )
    preceding_ranges = Window.partitionBy("rec_key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    neighbour_columns = (
        nearest_agg(nearest_agg(_time_for_side(side)))
        .over(preceding_ranges.orderBy(sort("_range")))
        .alias(f"{direction}_{side}")
        for direction, (sort, nearest_agg, _) in DIRECTIONS.items()
        for side in SIDES
    )
    range_neighbours = with_ranges.groupBy("rec_key", "_range").agg(*neighbour_columns)
    return with_ranges.join(F.broadcast(range_neighbours), ["rec_key", "_range"])


def _time_for_side(side: str) -> Column:
    return F.expr(f"IF(side = '{side}', _ms, NULL)")


def _limit_duplicates(records: DataFrame, limit: int) -> DataFrame:
    """Cap each hot timestamp at its first ``limit`` records. These match first; the rest are left for a later pass."""
    group_keys = ["rec_key", "side", "_ms"]
    regular_records, hot_records = find_hot_keys(records, group_keys).separate(records)
    ranked = with_running_aggregates(
        hot_records, group_keys, POSITION, _rank=("sum", F.lit(1))
    )
    capped = ranked.where(f"_rank < {limit}").select(
        *records.columns, F.expr(f"_rank = {limit - 1} AS _hides_more")
    )
    return regular_records.withColumn("_hides_more", F.lit(False)).unionByName(capped)


def _match_by_rank(records: DataFrame, timestamp_pairs: DataFrame) -> DataFrame:
    """For each pair of timestamps, match the n-th left record with the n-th right record."""
    ranked_sides = []
    for side in SIDES:
        side_records = records.where(f"side = '{side}'").withColumnRenamed(
            "_ms", f"{side}_ms"
        )
        join_keys = ["rec_key", f"{side}_ms"]
        candidates = salted_lookup_join(
            side_records,
            timestamp_pairs.select("rec_key", "left_ms", "right_ms"),
            join_keys,
            POSITION,
        )
        ranked = with_running_aggregates(
            candidates, join_keys, POSITION, _rank=("sum", F.lit(1))
        ).drop("side")
        ranked_sides.append(
            ranked.withColumnsRenamed(
                {"partition_no": f"{side}_partition", "offset_no": f"{side}_offset"}
            )
        )
    return (
        ranked_sides[0]
        .join(ranked_sides[1], ["_rank", "rec_key", "left_ms", "right_ms"])
        .drop("_rank")
    )


def _exclude_matched(records: DataFrame, pairs: DataFrame) -> DataFrame:
    matched_positions = {
        side: pairs.select(f"{side}_partition", f"{side}_offset").toDF(*POSITION)
        for side in SIDES
    }
    return records.join(
        union_with_label("side", **matched_positions),
        ["offset_no", "partition_no", "side"],
        "left_anti",
    )
