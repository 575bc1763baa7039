"""Deduplication against kept records only, so that a continuously repeating id is emitted at intervals.

Whether a record is kept depends on earlier decisions, in a chain that can span the whole log. The algorithm resolves
this without scanning all of an id's records in a single task:

1. A record is a *forward leader* if no record in its lookahead window arrived earlier. Select an id's forward leaders
   in ascending time order, skipping those in the window of the last one selected. Every selected leader is kept: any
   earlier arrival in its window is also in the window of the previously selected leader, and so was dropped.
2. The same holds for backward leaders, selected in descending time order.
3. Records outside the windows of all selected leaders form short segments. Each segment fits in the window of its own
   first arrival, which is therefore the only record kept from that segment.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoless.operators.comparison import with_time_columns
from echoless.operators.graph import find_roots
from echoless.operators.rule import DedupRule
from echoless.operators.sliding import (
    repartition_by_time_block,
    with_isolated_flag,
    with_sliding_minima,
)
from echoless.sources.folders import materialize


def drop_duplicates_of_kept(
    records: DataFrame, rule: DedupRule = DedupRule()
) -> DataFrame:
    """Return the records that have no earlier *kept* record in their window, unchanged."""
    if rule.retention_ms is not None or rule.before != rule.after:
        raise ValueError("this variant needs an even window and no retention")
    radius = rule.before
    df = with_time_columns(records, rule)
    payload_cols = [
        name for name in records.columns if name not in (*rule.keys, *rule.order)
    ]
    eligible = df.filter("_ms IS NOT NULL")
    key = F.struct(*rule.keys).alias("_key")
    first_arrival = F.min(
        F.struct(F.struct(*rule.order).alias("_arrival"), *payload_cols)
    ).alias("_first")
    first_per_ms = eligible.groupBy("_ms", key).agg(first_arrival)
    observations = eligible.select("_ms", key)
    # Spark sorts by a leading numeric column much faster than by a struct.
    keys = ["_hash", "_key"]
    hashes = {"_hash": F.xxhash64("_key")}
    blocks = with_isolated_flag(
        first_per_ms.withColumns(hashes),
        keys,
        radius,
        radius,
        observations.withColumns(hashes),
    )
    flagged = materialize(
        with_sliding_minima(blocks, keys, radius, radius, "_first._arrival").selectExpr(
            "_key",
            "_ms",
            "_first",
            "_alone",
            "_least_after = _first._arrival AS _leads_forward",
            "_least_before = _first._arrival AS _leads_backward",
        )
    )
    candidates = flagged.filter("NOT _alone")
    leaders = (
        candidates.withColumn("_direction", F.expr("explode(array(1, -1))"))
        .filter("IF(_direction = 1, _leads_forward, _leads_backward)")
        .selectExpr("struct(_key, _direction) AS _line", "_ms * _direction AS _ms")
    )
    selected = _select_spaced_points(leaders, radius).selectExpr(
        "_line._key", "_ms * _line._direction AS _ms"
    )

    # The last leader selected before a remaining segment is at most 3 * radius from any record in that segment.
    window = (
        Window.partitionBy("_block", "_key")
        .orderBy("_ms")
        .rangeBetween(Window.unboundedPreceding, radius)
    )
    kept_candidates = (
        repartition_by_time_block(
            candidates.unionByName(selected, allowMissingColumns=True),
            ["_key"],
            3 * radius,
            radius,
        )
        .withColumn(
            "_taken", F.max(F.expr("IF(_first IS NULL, _ms, NULL)")).over(window)
        )
        .filter(
            f"_home AND _first IS NOT NULL AND (_taken = _ms OR _taken < _ms - {radius})"
        )
        .groupBy("_taken", "_key", F.expr("_taken = _ms"))
        .agg(F.min("_first").alias("_first"))
    )
    deduplicated = (
        flagged.filter("_alone")
        .select("_key", "_first")
        .unionByName(kept_candidates.select("_key", "_first"))
    )
    field_paths = {name: f"_first.`{name}`" for name in payload_cols}
    field_paths |= {name: f"_first._arrival.`{name}`" for name in rule.order}
    field_paths |= {name: f"_key.`{name}`" for name in rule.keys}
    bypassed = df.filter("_ms IS NULL").select(*records.columns)
    return deduplicated.select(
        *(field_paths[name] for name in records.columns)
    ).unionByName(bypassed)


def _select_spaced_points(points: DataFrame, radius: int) -> DataFrame:
    """For each ``_line``, greedily select the first point, then the first more than ``radius`` ms later, and so on.

    A point with no predecessor within ``radius`` starts a run. Every other point is linked to the latest point more
    than ``radius`` before it. The n-th point selected after the start is then the earliest one n hops away from it.
    """
    window = Window.partitionBy("_block", "_line").orderBy("_ms")
    edges = (
        repartition_by_time_block(points, ["_line"], 2 * radius + 1, 0)
        .withColumn("_previous", F.lag("_ms").over(window))
        .withColumn(
            "_start",
            F.max(F.expr(f"IF(_ms - _previous <= {radius}, NULL, _ms)")).over(window),
        )
        .withColumn(
            "_beyond",
            F.max("_ms").over(
                window.rangeBetween(Window.unboundedPreceding, -radius - 1)
            ),
        )
        .filter("_home")
        .selectExpr(
            "_ms",
            "IF(_start = _ms, NULL, struct(_line, _ms)) AS node",
            f"struct(_line, IF(_start >= _ms - {radius}, _start, _beyond) AS _ms) AS parent",
            f"IF(_start >= _ms - {radius}, 0L, 1L) AS hops",
        )
    )
    first_per_depth = (
        find_roots(materialize(edges))
        .groupBy("root", "hops")
        .agg(F.min("_ms").alias("_ms"))
    )
    return first_per_depth.select("root._line", "_ms")
