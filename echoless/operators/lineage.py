"""Resolve duplicates to their canonical record, through chains of time-window matches or shared identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.model import ARRIVAL_ORDER, POSITION
from echoless.operators.graph import connected_components, find_roots
from echoless.operators.rule import DEFAULT_WINDOW_MS, DedupRule
from echoless.operators.skew import salted_lookup_join
from echoless.operators.sliding import with_isolated_flag, with_sliding_minima
from echoless.sources.folders import materialize


def trace_duplicates(log: DataFrame, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Return each duplicate's parent, the surviving record at the root of its parent chain, and the hops to that root.

    A record's parent is its earliest-arriving match. All duplicates with the same timestamp share a parent, so chains
    are resolved per timestamp and only then joined back to the records.
    """
    rule = DedupRule(window_ms=window_ms)
    join_keys = ["_ms", "rec_value"]
    records = log.filter("rec_value IS NOT NULL AND event_ts IS NOT NULL").select(
        "rec_value",
        F.unix_millis("event_ts").alias("_ms"),
        F.struct(*ARRIVAL_ORDER).alias("arrival"),
    )
    timestamp_groups = records.groupBy(*join_keys).agg(
        F.min("arrival").alias("first"), F.count("*").alias("n_copies")
    )
    candidates = with_isolated_flag(
        timestamp_groups, ["rec_value"], rule.before, rule.after, records
    ).filter("NOT _alone OR n_copies > 1")
    edges = (
        with_sliding_minima(candidates, ["rec_value"], rule.before, rule.after, "first")
        .withColumn("parent", F.least("_least_before", "_least_after"))
        .filter("parent <> first OR n_copies > 1")
        .selectExpr(*join_keys, "nullif(first, parent) AS node", "parent", "1L AS hops")
    )
    return (
        salted_lookup_join(
            records, find_roots(materialize(edges)), join_keys, ["arrival"]
        )
        .filter("arrival <> parent")
        .selectExpr(
            "arrival.partition_no",
            "arrival.offset_no",
            "parent.partition_no AS parent_partition",
            "parent.offset_no AS parent_offset",
            "root.partition_no AS root_partition",
            "root.offset_no AS root_offset",
            "hops",
        )
    )


def group_linked_records(
    records: DataFrame, first_id: str, second_id: str
) -> DataFrame:
    """Group records that are transitively linked by sharing either of two string identifiers.

    Each record gets the position of its group's first arrival, the ``group_size``, and an ``is_duplicate`` flag that
    is true for all but that first arrival. The graph has one node per identifier rather than per record, and connects
    the nodes that share a second identifier as a star rather than pairwise.
    """
    node = F.coalesce(
        F.concat(F.lit("first:"), first_id),
        F.concat(F.lit("second:"), second_id),
        F.concat_ws(":", F.lit("position"), *POSITION),
    )
    members = materialize(
        records.select(
            node.alias("node"),
            F.col(second_id).alias("link"),
            F.struct(*ARRIVAL_ORDER).alias("arrival"),
        )
    )
    linked = members.filter("link IS NOT NULL")
    hubs = (
        linked.groupBy("link")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter("hub <> last")
    )
    edges = (
        salted_lookup_join(linked, hubs, ["link"], ["arrival"])
        .selectExpr("node AS a", "hub AS b")
        .distinct()
    )

    labelled = salted_lookup_join(
        members, connected_components(edges), ["node"], ["arrival"], "left"
    )
    grouped = materialize(
        labelled.select(F.coalesce("component", "node").alias("component"), "arrival")
    )
    group_stats = grouped.groupBy("component").agg(
        F.min("arrival").alias("first"), F.count("*").alias("group_size")
    )
    return salted_lookup_join(
        grouped, group_stats, ["component"], ["arrival"]
    ).selectExpr(
        "arrival.partition_no",
        "arrival.offset_no",
        "first.partition_no AS first_partition",
        "first.offset_no AS first_offset",
        "group_size",
        "arrival <> first AS is_duplicate",
    )
