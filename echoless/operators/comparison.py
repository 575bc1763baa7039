"""Compare each record with all earlier observations of its id, in one shuffle and without a pairwise self-join.

Event time is bucketed into cells no wider than the window plus two milliseconds, so two observations in one cell
cannot fall on opposite sides of a record's window. The window therefore contains an earlier observation from the cell
if and only if the maximum earlier time is not before the window and the minimum is not after it. Both are running
aggregates in arrival order. Two grids of cells, offset by half a cell, together cover the whole window.

The internal columns are ``_ms`` (the event time; null unless the record is an observation), ``_new`` (false for
historical observations) and ``_copy`` (known to have the same id and exact event time as an earlier record).
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoless.functions.time import to_epoch_ms, floor_to_bucket
from echoless.operators.rule import DedupRule
from echoless.operators.running import with_running_aggregates
from echoless.operators.skew import (
    HotKeys,
    find_hot_keys_in_sample,
    draw_sample,
    estimate_row_count,
)
from echoless.operators.sliding import block_start, repartition_by_time_block
from echoless.sources.cache import CacheScope

GRIDS = (0, 1)
IS_OBSERVATION = "_ms IS NOT NULL"


def with_time_columns(
    records: DataFrame, rule: DedupRule, new: bool = True
) -> DataFrame:
    """Add ``_ms``, ``_new`` and, if the rule has a retention period, ``_stamp``: the timestamp used for expiry."""
    event_ms = F.when(F.col(rule.event_id).isNotNull(), to_epoch_ms(records, rule.time))
    columns = {"_ms": event_ms, "_new": F.lit(new)}
    if rule.retention_ms is not None:
        columns["_stamp"] = (
            to_epoch_ms(records, rule.arrival_time) if rule.arrival_time else event_ms
        )
    return records.withColumns(columns)


def retention_bucket_columns(rule: DedupRule) -> list[Column]:
    """Return grouping columns that bucket arrivals by retention period, or none unless expiry uses arrival time."""
    return (
        [floor_to_bucket("_stamp", rule.retention_ms + 1)] if rule.arrival_time else []
    )


def partition_for_comparison(
    df: DataFrame, rule: DedupRule, history: DataFrame | None = None, repeats: int = 0
) -> DataFrame:
    """Repartition rows and history to co-locate each row with the observations in its window, while limiting skew.

    Both inputs need the columns from ``with_time_columns``. If observations expire, ``_clock`` is also added. Rows
    that need no comparison are salted with ``_lane`` to distribute them evenly. A single sample, and therefore a
    single scan, provides all hot keys and the range boundaries for computing the clock.
    If the caller will explode each row into up to ``repeats`` rows, partitions are sized accordingly.
    """
    combined = (
        df if history is None else df.unionByName(history, allowMissingColumns=True)
    )
    sample_columns = dict.fromkeys(
        ("_new", "_ms", *rule.keys, *(rule.order if rule.has_clock else ()))
    )
    with CacheScope() as cache:
        sample = cache.keep(draw_sample(combined.select(*sample_columns)))
        hot_blocks = find_hot_keys_in_sample(
            sample.filter(IS_OBSERVATION),
            [*rule.keys, block_start(rule.before, rule.after)],
        )
        n_sort_rows = repeats and repeats * estimate_row_count(sample)
        flagged = _mark_copies(df, rule, hot_blocks, sample.filter("_new"))
        if rule.retention_ms is not None:
            flagged = _with_clock(flagged, df, rule, history, sample.filter("_new"))
    if history is not None:
        flagged = flagged.unionByName(
            _deduplicate_observations(history, rule, hot_blocks),
            allowMissingColumns=True,
        )
    salt = F.when(F.expr("_copy OR _ms IS NULL"), F.hash(*rule.order)).otherwise(0)
    hot_keys = replace(hot_blocks, columns=(*rule.keys, "_block"))
    salted = flagged.withColumn("_lane", salt)
    return repartition_by_time_block(
        salted, [*rule.keys, "_lane"], rule.before, rule.after, hot_keys, n_sort_rows
    )


def block_columns(rule: DedupRule) -> list[str]:
    """Return the partition columns required for a window over the output of ``partition_for_comparison``."""
    return [*rule.keys, "_lane", "_block", "_copy"]


def with_earlier_extremes(
    partitioned: DataFrame, rule: DedupRule, window_col: str | None = None
) -> DataFrame:
    """Add ``_low`` and ``_high`` for each grid: the min and max event times of earlier arrivals in the record's cell.

    If expiry uses arrival time, also add their min and max ``_stamp`` as ``_oldest`` and ``_newest``. ``window_col``
    optionally names a column of per-row window sizes, no larger than the rule's. Each row is then compared only with
    rows that have the same window size.
    """
    before, _ = window_bounds_sql(rule, window_col)
    half_cell = f"({before} + 1L)"
    partition_columns = (
        [*block_columns(rule), window_col] if window_col else block_columns(rule)
    )
    df = partitioned
    order_columns = ["_new", *rule.order, "_ms"]
    for grid in GRIDS:
        cell = floor_to_bucket(f"_ms + {grid} * {half_cell}", f"2 * {half_cell}")
        arrival_window = Window.partitionBy(*partition_columns, cell).orderBy(
            *order_columns
        )
        preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
        agg_exprs = {"_low": F.min("_ms"), "_high": F.max("_ms")}
        if rule.arrival_time:
            agg_exprs |= {"_oldest": F.min("_stamp"), "_newest": F.max("_stamp")}
        df = df.withColumns(
            {
                f"{name}{grid}": expr.over(preceding_window)
                for name, expr in agg_exprs.items()
            }
        )
        # Break ties so that the same one of several identical rows sorts first in the next grid, even if a sort spills.
        order_columns.append(
            F.expr(f"{matches_in_cell(rule, grid, window_col)} IS TRUE")
        )
    return df


def window_bounds_sql(
    rule: DedupRule, window_col: str | None = None
) -> tuple[str, str]:
    """Return SQL for the window's lookback and lookahead, from ``window_col`` if given and otherwise from the rule."""
    return (
        (f"({window_col} DIV 2)", f"({window_col} - {window_col} DIV 2)")
        if window_col
        else (str(rule.before), str(rule.after))
    )


def matches_in_cell(rule: DedupRule, grid: int, window_col: str | None = None) -> str:
    """Return a SQL predicate for whether an earlier observation in the record's ``grid`` cell is within its window."""
    before, after = window_bounds_sql(rule, window_col)
    return f"(_high{grid} >= _ms - {before} AND _low{grid} <= _ms + {after})"


def has_match(rule: DedupRule, window_col: str | None = None) -> Column:
    """Return whether any earlier observation, expired or not, is within the record's window. Never null."""
    return F.expr(
        f"_copy OR ({' OR '.join(matches_in_cell(rule, grid, window_col) for grid in GRIDS)}) IS TRUE"
    )


def _mark_copies(
    df: DataFrame, rule: DedupRule, hot_blocks: HotKeys, sample: DataFrame
) -> DataFrame:
    """In hot blocks, flag all but the first arrival per key and event time as ``_copy``.

    A copy always has a match and suppresses nothing that the first arrival does not, so it need not be shuffled to
    its block. If expiry uses arrival time, the last arrival is also left unflagged because it expires after the first.
    A hot key and event time combination is salted, and each salt bucket keeps its own first arrival.
    """
    if not hot_blocks:
        return df.withColumn("_copy", F.lit(False))
    regular_df, hot_df = hot_blocks.separate(df, only_if=IS_OBSERVATION)
    salted = find_hot_keys_in_sample(
        sample.filter(IS_OBSERVATION), [*rule.keys, "_ms"]
    ).scatter(hot_df, rule.order, "_slice")
    arrival_window = Window.partitionBy(
        "_ms", *rule.keys, "_slice", *retention_bucket_columns(rule)
    ).orderBy(*rule.order)
    is_copy = F.row_number().over(arrival_window) > 1
    if rule.arrival_time:
        is_copy &= F.lead("_stamp").over(arrival_window).isNotNull()
    return regular_df.withColumn("_copy", F.lit(False)).unionByName(
        salted.withColumn("_copy", is_copy).drop("_slice")
    )


def _deduplicate_observations(
    history: DataFrame, rule: DedupRule, hot_blocks: HotKeys
) -> DataFrame:
    """In hot blocks, deduplicate history by key and event time, keeping the observation that expires last."""
    if hot_blocks:
        regular_df, hot_df = hot_blocks.separate(history, only_if=IS_OBSERVATION)
        agg_columns = [name for name in ("_new", "_stamp") if name in history.columns]
        deduplicated = hot_df.groupBy("_ms", *rule.keys).agg(
            *(F.max(name).alias(name) for name in agg_columns)
        )
        history = regular_df.unionByName(deduplicated, allowMissingColumns=True)
    return history.withColumn("_copy", F.lit(False))


def _with_clock(
    flagged: DataFrame,
    source_df: DataFrame,
    rule: DedupRule,
    history: DataFrame | None,
    sample: DataFrame,
) -> DataFrame:
    """Add ``_clock``: the arrival time if the rule uses one, otherwise the running max event time at arrival."""
    if rule.arrival_time:
        return flagged.withColumn("_clock", F.col("_stamp"))
    if history is not None:
        initial_clocks = history.groupBy(*rule.scope, "_new").agg(
            F.max("_ms").alias("_ms")
        )
        flagged, source_df = (
            df.unionByName(initial_clocks, allowMissingColumns=True)
            for df in (flagged, source_df)
        )
    order_columns = ["_new", *rule.order]
    with_clock_df = with_running_aggregates(
        flagged,
        rule.scope,
        order_columns,
        same_rows=source_df,
        sample=sample,
        _clock=("max", "_ms"),
    )
    return with_clock_df.filter("_new")
