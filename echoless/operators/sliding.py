"""Sliding window aggregates over a fixed lookback and lookahead, without self-joins.

Rows store their timestamp in milliseconds as ``_ms``. Each key's rows are partitioned into time blocks, so a hot key
is spread across tasks. Aggregates expect input that is pre-aggregated to one row per key and millisecond, which bounds
a key's rows in a block by the block width, regardless of the number of source records.

Spark's range frames recompute their aggregate for every row, which is quadratic for a dense key. All frames here are
cumulative, so the cost is that of sorting.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from echoless.functions.time import HOUR_MS, MINUTE_MS, floor_to_bucket, time_literal
from echoless.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys_in_sample,
    draw_sample,
    estimate_row_count,
)
from echoless.settings import get_max_broadcast_rows, get_sort_task_count
from echoless.sources.cache import CacheScope

TIME_BUCKET_MS = 10 * MINUTE_MS
MAX_TIME_BUCKETS = 100_000
MAX_TIME_RANGES = 16
NEIGHBOUR_SHIFTS = (-1, 0, 1)


def block_width(before: int, after: int) -> int:
    """Return the time block width for a lookback and lookahead, large enough that few rows lie near a boundary."""
    return max(4 * (before + after), 2 * HOUR_MS)


def block_start(before: int, after: int) -> Column:
    """Return the start of the time block that contains each row."""
    return floor_to_bucket("_ms", block_width(before, after))


def repartition_by_time_block(
    df: DataFrame,
    keys: Sequence[str],
    before: int,
    after: int,
    hot_blocks: HotKeys = NO_HOT_KEYS,
    n_sort_rows: int = 0,
) -> DataFrame:
    """Repartition by ``keys`` and ``_block``, co-locating each row with all rows in its time window.

    The window runs from ``before`` ms earlier to ``after`` ms later. Rows near a boundary are replicated to the
    adjacent block, where ``_home`` is false. Window functions partitioned by at least ``keys`` and ``_block`` need no
    further shuffle. The blocks in ``hot_blocks``, identified by ``_block``, are split into sub-blocks one window wide.

    Spark sizes tasks by shuffle bytes and cannot account for rows that are exploded after the shuffle. Callers that do
    this should pass the estimated total number of rows to sort as ``n_sort_rows``, which determines the task count.
    """
    width = block_width(before, after)
    first = floor_to_bucket(f"_ms - {after}", width)
    last = floor_to_bucket(f"_ms + {before}", width)
    df = df.withColumn("_block", F.explode_outer(F.sequence(first, last, F.lit(width))))
    home_block = floor_to_bucket("_ms", width)
    if hot_blocks:
        step = f"IF(_slices > 1, {before + after + 1}L, {width}L)"
        times = (
            f"greatest(_ms - {after}, _block)",
            f"least(_ms + {before}, _block + {width - 1})",
            "_ms",
        )
        first, last, sub_block = (
            F.col("_block") + floor_to_bucket(f"{time} - _block", step)
            for time in times
        )
        df = hot_blocks.with_slices(df, "_slices").withColumn(
            "_own", F.when(F.col("_block") == home_block, sub_block)
        )
        df = df.withColumn(
            "_block", F.explode_outer(F.sequence(first, last, F.expr(step)))
        )
        home_block = F.col("_own")
    df, n_tasks = df.drop("_slices"), n_sort_rows and get_sort_task_count(
        df.sparkSession, n_sort_rows
    )
    blocks = (
        df.repartition(n_tasks, *keys, "_block")
        if n_tasks
        else df.repartition(*keys, "_block")
    )
    return blocks.withColumn("_home", F.col("_block").eqNullSafe(home_block)).drop(
        "_own"
    )


class LookbackFilter:
    """Prune historical rows to the time ranges that can match ``new_records``, without shuffling the history.

    ``spans`` holds at most MAX_TIME_RANGES end-exclusive millisecond ranges, aligned to multiples of TIME_BUCKET_MS.
    """

    def __init__(
        self, new_records: DataFrame, keys: Sequence[str], before: int, after: int
    ):
        width = TIME_BUCKET_MS * ((before + after) // TIME_BUCKET_MS + 1)
        self._keys = keys
        self._stretch = floor_to_bucket("_ms", width)
        window_bounds = F.expr(f"explode(array(_ms - {before}, _ms + {after}))")
        self._ends = new_records.filter("_ms IS NOT NULL").withColumn(
            "_ms", window_bounds
        )
        self._sizes = (
            self._ends.groupBy(self._stretch)
            .count()
            .orderBy("count")
            .limit(MAX_TIME_BUCKETS + 1)
            .collect()
        )
        starts = sorted(start for start, _ in self._sizes)
        gaps = [
            (earlier + width, later)
            for earlier, later in pairwise(starts)
            if earlier + width < later
        ]
        if len(starts) > MAX_TIME_BUCKETS:
            starts, gaps = (
                self._ends.select(F.min(self._stretch), F.max(self._stretch)).first(),
                [],
            )
        largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
            : MAX_TIME_RANGES - 1
        ]
        bounds = (
            sorted([starts[0], starts[-1] + width, *chain(*largest_gaps)])
            if starts
            else []
        )
        self.spans = list(zip(bounds[::2], bounds[1::2]))

    def covers(self, df: DataFrame, ts_col: str) -> Column:
        """Return a predicate for ``ts_col`` falling within ``spans``, which Parquet can use to skip row groups."""
        bounds = (
            [time_literal(df, ts_col, bound) for bound in span] for span in self.spans
        )
        return reduce(
            or_,
            ((F.col(ts_col) >= start) & (F.col(ts_col) < end) for start, end in bounds),
            F.lit(False),
        )

    def narrow(self, history: DataFrame) -> DataFrame:
        """Drop most rows of ``history`` that are outside the new records' windows, without shuffling it.

        Nearly all new records fall in a few recent time buckets, which are kept in full. Sparse buckets, which only
        late records touch, are filtered to the required keys. The number of key hashes is capped to fit a broadcast.
        """
        if len(self._sizes) > MAX_TIME_BUCKETS:
            return history
        row_budget = get_max_broadcast_rows(history.sparkSession)
        dense_buckets = []
        for start, size in self._sizes:
            row_budget -= size
            if row_budget < 0:
                dense_buckets.append(start)
        join_key = F.when(self._stretch.isin(dense_buckets), 0).otherwise(
            F.xxhash64(*self._keys, self._stretch)
        )
        lookup = (
            self._ends.select(join_key.alias("_wanted"))
            .filter("_wanted <> 0")
            .union(history.sparkSession.range(1))
        )
        return history.join(
            F.broadcast(lookup), join_key == F.col("_wanted"), "left_semi"
        )


def cumulative_window(
    keys: Sequence[Column | str], *order_by: Column | str
) -> WindowSpec:
    """Return a window from the first row of the partition up to and including the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_sliding_sums(
    df: DataFrame,
    keys: Sequence[str],
    before: int,
    after: int,
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Add a column for each entry in ``sum_exprs`` with the per-key sliding window sum of that SQL expression.

    Expressions may reference ``_block`` to keep sums of timestamps small.
    """
    blocks = repartition_by_time_block(df, keys, before, after)
    return (
        sum_within_blocks(blocks, keys, before, after, sum_exprs)
        .filter("_home")
        .drop("_home")
    )


def sum_within_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    before: int,
    after: int,
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Compute ``with_sliding_sums`` on rows already partitioned into time blocks for this window or a wider one.

    Uses a sweep line: each row's value is added when it enters the window and subtracted when it leaves.
    """
    events = blocks.withColumn("_sign", F.expr("explode(array(1, 0, -1))"))
    sweep_ms = F.expr(
        f"_ms + CASE _sign WHEN 1 THEN -{after} WHEN 0 THEN 0 ELSE {before} END"
    )
    window = cumulative_window(["_block", *keys], "_at", F.desc("_sign"))
    sums = {
        name: F.sum(F.expr(f"_sign * ({expr})")).over(window)
        for name, expr in sum_exprs.items()
    }
    return (
        events.withColumn("_at", sweep_ms)
        .withColumns(sums)
        .filter("_sign = 0")
        .drop("_sign", "_at")
    )


def nearest_gap_ms(keys: Sequence[str]) -> Column:
    """Return the gap in milliseconds to the nearest other row with the same keys, or null if there is none."""
    window = Window.partitionBy(*keys).orderBy("_ms")
    return F.least(
        F.col("_ms") - F.lag("_ms").over(window),
        F.lead("_ms").over(window) - F.col("_ms"),
    )


def with_isolated_flag(
    df: DataFrame,
    keys: Sequence[str],
    before: int,
    after: int,
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Partition rows into time blocks and add ``_alone``, true if the key has no other row within the window.

    A single sample is used to find the hot blocks to split and to estimate the task count for ``with_sliding_minima``.
    If ``df`` is expensive, pass its unaggregated ``source_df``, with the same ``keys`` and ``_ms``, to sample instead.
    """
    with CacheScope() as cache:
        sample = cache.keep(
            draw_sample((df if source_df is None else source_df).select(*keys, "_ms"))
        )
        hot_blocks = replace(
            find_hot_keys_in_sample(sample, [*keys, block_start(before, after)]),
            columns=(*keys, "_block"),
        )
        n_sort_rows = len(NEIGHBOUR_SHIFTS) * estimate_row_count(sample)
    is_isolated = F.coalesce(
        nearest_gap_ms([*keys, "_block"]) > max(before, after), F.lit(True)
    )
    return repartition_by_time_block(
        df, keys, before, after, hot_blocks, n_sort_rows
    ).withColumn("_alone", is_isolated)


def with_sliding_minima(
    blocks: DataFrame, keys: Sequence[str], before: int, after: int, value_expr: str
) -> DataFrame:
    """Add the minimum of ``value_expr`` over the preceding ``before`` ms and over the following ``after`` ms.

    The columns are ``_least_before`` and ``_least_after``; both include the current row. ``blocks`` must come from
    ``with_isolated_flag``, and ``after`` must equal ``before`` or ``before + 1``. With buckets as wide as the lookback,
    each range covers the rest of the row's own bucket plus part of an adjacent one. Shifting adjacent rows into the
    bucket turns both parts into running minima. Shifted copies carry only the value, to avoid sorting the payload
    columns three times.
    """
    payload_cols = [
        name for name in blocks.columns if name not in (*keys, "_block", "_ms")
    ]
    shifted = (
        blocks.withColumn("_value", F.expr(value_expr))
        .withColumn(
            "_shift", F.expr(f"explode(IF(_alone, array(0), array{NEIGHBOUR_SHIFTS}))")
        )
        .withColumns(
            {name: F.when(F.col("_shift") == 0, F.col(name)) for name in payload_cols}
        )
        .withColumn(
            "_at",
            F.expr(
                f"_ms + CASE _shift WHEN -1 THEN -{after} WHEN 0 THEN 0 ELSE {before} END"
            ),
        )
        .withColumn("_cell", floor_to_bucket("_at", before + 1))
    )
    asc_window = cumulative_window([*keys, "_block", "_cell"], "_at", "_shift")
    desc_window = cumulative_window(
        [*keys, "_block", "_cell"], F.desc("_at"), F.desc("_shift")
    )

    def running_min(shift: int, window: WindowSpec) -> Column:
        return F.min(F.expr(f"IF(_shift = {shift}, _value, NULL)")).over(window)

    minima = {
        "_least_before": F.least(
            running_min(0, asc_window), running_min(1, desc_window)
        ),
        "_least_after": F.least(
            running_min(-1, asc_window), running_min(0, desc_window)
        ),
    }
    original_rows = shifted.withColumns(minima).filter("_shift = 0 AND _home")
    return original_rows.drop("_value", "_shift", "_at", "_cell", "_block", "_home")
