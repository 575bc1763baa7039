"""Running aggregates over groups of any size.

A topic has about a dozen partitions regardless of its size, so a window over ``partition_no`` would use only a dozen
tasks. Instead, the ordered rows are split into ranges of similar size. Each range is scanned independently, starting
from the aggregate of the preceding ranges.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from echoless.operators.skew import get_sampled_rows_per_group
from echoless.settings import SPLITS_PER_GROUP, get_rows_per_group

MAX_RANGES = 16_384
SAMPLED_ROWS_PER_RANGE = 20

_AGGREGATE_FUNCTIONS = {"min": F.min, "max": F.max, "sum": F.sum}
# Null-safe functions for merging two partial aggregates.
_COMBINE_FUNCTIONS = {
    "min": F.least,
    "max": F.greatest,
    "sum": lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
}


def with_running_aggregates(
    df: DataFrame,
    scope: Sequence[str],
    order: Sequence[str],
    n_rows: int | None = None,
    same_rows: DataFrame | None = None,
    sample: DataFrame | None = None,
    **aggregates: tuple[str, Column | str],
) -> DataFrame:
    """Add running aggregates over the rows in the same ``scope`` that strictly precede each row in ``order``.

    Each aggregate is given as ``name=(func, value)``, where func is "min", "max" or "sum". With no preceding rows, a
    sum is 0 and the others are null. ``order`` must be unique within a scope.

    Computing the ranges takes up to three extra scans of ``df``. Passing ``n_rows`` (exact or estimated) avoids the
    count, and passing a ``sample`` from ``draw_sample`` avoids two scans. If ``df`` is expensive to compute, pass
    ``same_rows`` to scan instead: a cheaper DataFrame with the same data in the columns used here.
    """

    def agg_preceding(
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
        func: str,
        value: Column | str,
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return _AGGREGATE_FUNCTIONS[func](value).over(window)

    same_rows = df if same_rows is None else same_rows
    bounds_source = same_rows
    rows_per_group = get_rows_per_group(df.sparkSession)
    if sample is not None:
        bounds_source = sample
        rows_per_group = get_sampled_rows_per_group(sample)
        n_rows = None
    n_rows = bounds_source.count() if n_rows is None else n_rows
    bounds = []
    if (n_groups := n_rows // rows_per_group) > 1:
        bounds = sample_range_bounds(
            bounds_source, [*scope, *order], n_rows, SPLITS_PER_GROUP * n_groups
        )
    bucketed = with_range_id(df, [*scope, *order], bounds)
    prefixes = {name: F.lit(None) for name in aggregates}
    if bounds:
        range_aggregates = (
            with_range_id(same_rows, [*scope, *order], bounds)
            .groupBy(*scope, "_range")
            .agg(
                *(
                    _AGGREGATE_FUNCTIONS[func](value).alias(name)
                    for name, (func, value) in aggregates.items()
                )
            )
        )
        # At most one row per boundary: only scopes that span a boundary need a prefix, and each falls in one scope.
        range_prefixes = range_aggregates.select(
            F.struct(*scope, "_range").alias("_continued"),
            agg_preceding(scope, ["_range"], "max", "_range").alias("_previous_range"),
            *(
                agg_preceding(scope, ["_range"], func, name).alias(f"_carried_{name}")
                for name, (func, _) in aggregates.items()
            ),
        ).filter("_previous_range IS NOT NULL")
        bucketed = bucketed.join(
            F.broadcast(range_prefixes),
            F.struct(*scope, "_range") == F.col("_continued"),
            "left",
        )
        prefixes = {name: F.col(f"_carried_{name}") for name in aggregates}
    return bucketed.select(
        *df.columns,
        *(
            _COMBINE_FUNCTIONS[func](
                prefixes[name], agg_preceding([*scope, "_range"], order, func, value)
            ).alias(name)
            for name, (func, value) in aggregates.items()
        ),
    )


def sample_range_bounds(
    df: DataFrame, columns: Sequence[str], n_rows: int, n_ranges: int
) -> list[str]:
    """Sample values of ``columns`` that split the ``n_rows`` sorted rows into up to MAX_RANGES similar-sized ranges."""
    n_ranges = min(n_ranges, MAX_RANGES)
    if n_ranges < 2:
        return []
    sample_size = SAMPLED_ROWS_PER_RANGE * n_ranges
    sample = collect_range_bounds(
        df.sample(min(1.0, sample_size / n_rows), seed=0), columns, 2 * sample_size
    )
    return (
        [sample[len(sample) * i // n_ranges] for i in range(1, n_ranges)]
        if sample
        else []
    )


def collect_range_bounds(
    df: DataFrame, columns: Sequence[str], limit: int
) -> list[str]:
    """Collect the lowest ``limit`` values of ``columns`` in order, as the JSON bounds ``with_range_id`` expects."""
    lowest = df.select(*columns).orderBy(*columns).limit(limit)
    return [
        bound for (bound,) in lowest.select(F.to_json(F.struct(*columns))).collect()
    ]


def with_range_id(
    df: DataFrame, columns: Sequence[str], bounds: Sequence[str]
) -> DataFrame:
    """Add ``_range``, the number of bounds at or before each row, found by binary search."""
    if not bounds:
        return df.withColumn("_range", F.lit(0))
    # Use the same nullable type on both sides to avoid a cast in each comparison.
    key_schema = df.select(*columns).schema.toNullable()
    # A scalar subquery sends the bounds to each task as one binary value; a literal would need an object per value.
    bounds_json = df.sparkSession.createDataFrame(
        pa.table({"cuts": [f"[{','.join(bounds)}]"]})
    )
    bounds_array = bounds_json.select(
        F.from_json("cuts", ArrayType(key_schema))
    ).scalar()
    # One projection per step keeps the search in codegen, which a higher-order function would not.
    bucketed = df.withColumns(
        {"_sought": F.struct(*columns).cast(key_schema), "_range": F.lit(0)}
    )
    for bit in reversed(range(len(bounds).bit_length())):
        at_or_after_bound = F.col("_sought") >= F.get(
            bounds_array, F.expr(f"_range | {(1 << bit) - 1}")
        )
        bucketed = bucketed.withColumn(
            "_range", F.col("_range") + F.when(at_or_after_bound, 1 << bit).otherwise(0)
        )
    # The explode stops later joins from inlining the projections, which would double the expression size per step.
    return bucketed.drop("_sought").withColumn("_range", F.explode(F.array("_range")))
