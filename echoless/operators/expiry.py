"""Determine whether a record's earlier matches are still within the retention period.

An occurrence is retained for a record if its ``_stamp`` is at or after the record's ``_horizon``, which is the
record's ``_clock`` minus the retention. The running min/max aggregates from the comparison step resolve nearly every
record. They are inconclusive for a late record with expired occurrences on one side and out-of-window ones on the
other; those few records are resolved with an exact lookup.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoless.functions.time import floor_to_bucket
from echoless.operators.comparison import (
    GRIDS,
    retention_bucket_columns,
    has_match,
    matches_in_cell,
)
from echoless.operators.rule import DedupRule
from echoless.operators.skew import NO_HOT_KEYS, salted_lookup_join, prefilter_by_hash
from echoless.settings import get_rows_per_group
from echoless.sources.cache import CacheScope
from echoless.sources.folders import materialize

BYPASSED = "bypassed"
NEW = "new"
DROPPED = "dropped"
EXPIRED = "expired"
SUMMARY_LEVELS = 3


def fast_path_verdict(rule: DedupRule) -> Column:
    """Return the verdict for a compared row with a ``_horizon``, or null if the min/max aggregates are inconclusive."""
    window_start = f"_ms - {rule.before}"
    window_end = f"_ms + {rule.after}"
    definite_matches = ["_copy AND _stamp >= _horizon"]
    possible_matches = []
    if rule.arrival_time:
        for grid in GRIDS:
            definite_matches.append(
                f"{matches_in_cell(rule, grid)} AND _oldest{grid} >= _horizon"
            )
            definite_matches.append(
                f"_low{grid} >= {window_start} AND _high{grid} <= {window_end} AND _newest{grid} >= _horizon"
            )
            possible_matches.append(
                f"{matches_in_cell(rule, grid)} AND _newest{grid} >= _horizon"
            )
    else:
        definite_matches.append(f"_horizon <= {window_start}")
        possible_matches.append(f"_copy AND _horizon <= {window_end}")
        for grid in GRIDS:
            definite_matches += [
                f"{bound}{grid} BETWEEN _horizon AND {window_end}"
                for bound in ("_low", "_high")
            ]
            possible_matches.append(
                f"_low{grid} < _horizon AND _horizon <= {window_end} AND _high{grid} > {window_end}"
            )
    return (
        F.when(F.col("_ms").isNull(), BYPASSED)
        .when(~has_match(rule), NEW)
        .when(F.expr(" OR ".join(definite_matches)), DROPPED)
        .when(F.expr(f"({' OR '.join(possible_matches)}) IS NOT TRUE"), EXPIRED)
    )


def resolve_ambiguous_verdicts(
    verdicts: DataFrame,
    occurrences: DataFrame,
    rule: DedupRule,
    cache: CacheScope | None = None,
) -> DataFrame:
    """Fill in the null ``_verdict`` values of ``verdicts``. Both inputs are read more than once.

    Occurrences are pre-aggregated into time buckets of three widths, each a multiple of the previous one. Any interval
    is covered by whole buckets that share a parent bucket with one of its two endpoints, so a record is checked
    against at most a few hundred summaries, however often its id occurs.
    """
    ambiguous = verdicts.filter("_verdict IS NULL")
    n_endpoints = 2 * ambiguous.count()
    if n_endpoints == 0:
        return verdicts
    store = cache.store if cache else materialize
    fan_out = ceil(rule.window_ms ** (1 / SUMMARY_LEVELS)) + 1
    bucket_widths = F.explode(
        F.array(
            *(F.lit(fan_out**level).cast("bigint") for level in range(SUMMARY_LEVELS))
        )
    )
    id_columns = {
        "_key": F.struct(*rule.keys),
        "_arrival": F.struct("_new", *rule.order),
    }
    ambiguous = store(ambiguous).withColumns(id_columns)

    start_sql = (
        f"_ms - {rule.before}"
        if rule.arrival_time
        else f"greatest(_ms - {rule.before}, _horizon)"
    )
    endpoints = ambiguous.selectExpr(
        *id_columns, "_horizon", f"{start_sql} AS _start", f"_ms + {rule.after} AS _end"
    )
    endpoints = endpoints.withColumn("_ms", F.expr("explode(array(_start, _end))"))
    bucket_hash = F.xxhash64("_key", floor_to_bucket("_ms", fan_out**SUMMARY_LEVELS))
    parent_bucket = floor_to_bucket("_ms", f"_width * {fan_out}").alias("_wider_span")
    summaries = (
        prefilter_by_hash(
            occurrences.filter("_ms IS NOT NULL").withColumns(id_columns),
            bucket_hash,
            endpoints.select(bucket_hash),
            n_endpoints,
        )
        .withColumn("_width", bucket_widths)
        .groupBy(
            floor_to_bucket("_ms", "_width"),
            parent_bucket,
            "_key",
            "_width",
            *retention_bucket_columns(rule),
        )
        .agg(
            F.min("_ms").alias("_low"),
            F.max("_ms").alias("_high"),
            F.min("_arrival").alias("_first"),
            F.max("_stamp").alias("_newest"),
        )
    )
    matched = salted_lookup_join(
        endpoints.withColumn("_width", bucket_widths).select("*", parent_bucket),
        summaries,
        on=["_key", "_width", "_wider_span"],
        identity=["_arrival"],
        how="left_semi",
        condition="_low >= _start AND _high <= _end AND _first < _arrival AND _newest >= _horizon",
        crowds=(
            NO_HOT_KEYS
            if n_endpoints <= get_rows_per_group(verdicts.sparkSession)
            else None
        ),
    )
    join_keys = [*id_columns, "_horizon"]
    duplicates = matched.select(*join_keys, F.lit(DROPPED).alias("_verdict")).distinct()
    resolved = (
        ambiguous.drop("_verdict")
        .join(duplicates, join_keys, "left")
        .fillna({"_verdict": EXPIRED})
    )
    return verdicts.filter("_verdict IS NOT NULL").unionByName(
        store(resolved.drop(*id_columns))
    )
