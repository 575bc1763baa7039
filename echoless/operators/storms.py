"""Detection of retry storms, where the same value arrives many times within a short window."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoless.functions.time import MINUTE_MS, floor_to_bucket
from echoless.model import ARRIVAL_ORDER
from echoless.operators.skew import find_hot_keys
from echoless.operators.sliding import block_start, repartition_by_time_block


@dataclass(frozen=True)
class StormRule:
    """A value is in a storm while at least ``threshold`` of its records arrived in the last ``window_ms``."""

    threshold: int = 10
    window_ms: int = 5 * MINUTE_MS

    def __post_init__(self) -> None:
        if self.threshold < 2 or self.window_ms < 0:
            raise ValueError(
                "a storm needs a threshold of at least 2 and a window that is not negative"
            )

    @property
    def memory_ms(self) -> int:
        """The lookback needed to cover the window of the previous arrival, which may itself be one window earlier."""
        return 2 * self.window_ms


def find_storm_onsets(log: DataFrame, rule: StormRule = StormRule()) -> DataFrame:
    """Return the records that start a storm: the threshold is met on arrival, but not at the value's previous one."""
    arrivals = log.filter("rec_value IS NOT NULL").withColumn(
        "_ms", F.unix_millis("arrived_ts")
    )
    hot_keys = find_hot_keys(arrivals, ["rec_value", block_start(rule.memory_ms, 0)])
    if hot_keys:
        regular_rows, hot_rows = hot_keys.separate(arrivals)
        arrivals = regular_rows.unionByName(_get_bucket_edge_arrivals(hot_rows, rule))

    window = Window.partitionBy("rec_value", "_block").orderBy(*ARRIVAL_ORDER)

    def is_in_storm(lag_offset: int) -> Column:
        latest_ms, earliest_ms = (
            F.lag("_ms", lag_offset + n).over(window) for n in (0, rule.threshold - 1)
        )
        return F.coalesce(latest_ms - earliest_ms <= rule.window_ms, F.lit(False))

    return (
        repartition_by_time_block(arrivals, ["rec_value"], rule.memory_ms, 0)
        .withColumn("_onset", is_in_storm(0) & ~is_in_storm(1))
        .filter("_onset AND _home")
        .select(*log.columns)
    )


def _get_bucket_edge_arrivals(arrivals: DataFrame, rule: StormRule) -> DataFrame:
    """Return the first and last ``threshold`` arrivals of each value in each window-sized time bucket.

    The arrivals in between are mid-storm: they cannot start one, and no later arrival looks back as far as them.
    Spark also applies this window group limit before the shuffle.
    """
    window = Window.partitionBy("_cell", "rec_value")
    bucketed = arrivals.withColumn("_cell", floor_to_bucket("_ms", rule.window_ms + 1))
    first_arrivals, last_arrivals = (
        bucketed.withColumn(
            "_rank", F.row_number().over(window.orderBy(*map(direction, ARRIVAL_ORDER)))
        )
        .filter(f"_rank <= {rule.threshold}")
        .drop("_cell", "_rank")
        for direction in (F.asc, F.desc)
    )
    return first_arrivals.union(last_arrivals).distinct()
