"""Windowed deduplication of stored records. ``DedupRule`` defines what counts as a duplicate.

The operators accept an optional ``history`` of observations, as returned by ``to_observations``. These are treated as
having arrived before every record, so deduplicating a log incrementally gives the same result as a single full run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.functions.time import to_epoch_ms
from echoless.operators.comparison import (
    has_match,
    partition_for_comparison,
    with_time_columns,
    with_earlier_extremes,
)
from echoless.operators.expiry import (
    DROPPED,
    fast_path_verdict,
    resolve_ambiguous_verdicts,
)
from echoless.operators.rule import DedupRule
from echoless.operators.skew import salted_lookup_join
from echoless.operators.sliding import LookbackFilter
from echoless.sources.cache import CacheScope
from echoless.sources.folders import materialize

MAX_BROADCAST_CLOCKS = 10_000


def drop_duplicates(
    records: DataFrame,
    rule: DedupRule = DedupRule(),
    history: DataFrame | None = None,
    cache: CacheScope | None = None,
) -> DataFrame:
    """Return the non-duplicate records, unchanged."""
    return (
        flag_duplicates(records, rule, history, cache)
        .filter("NOT is_duplicate")
        .drop("is_duplicate")
    )


def flag_duplicates(
    records: DataFrame,
    rule: DedupRule = DedupRule(),
    history: DataFrame | None = None,
    cache: CacheScope | None = None,
) -> DataFrame:
    """Add a non-null ``is_duplicate`` column to every record.

    A rule with a retention period reads its intermediate results more than once. They are persisted in ``cache`` if
    one is given, and otherwise in scratch tables that last until the application ends.
    """
    if rule.retention_ms is not None:
        classified = _classify_records(records, rule, history, cache)
        return classified.select(
            *records.columns, (F.col("_verdict") == DROPPED).alias("is_duplicate")
        )
    compared = _compare_with_earlier(records, rule, history).filter("_new")
    return compared.select(*records.columns, has_match(rule).alias("is_duplicate"))


def with_verdicts(
    records: DataFrame, rule: DedupRule, history: DataFrame | None = None
) -> DataFrame:
    """Add a ``verdict`` column to every record. The rule must have a retention period.

    The verdict is "bypassed" if the id or time is null, "dropped" for a duplicate, "expired" if the record is kept
    only because its matches have expired, and "new" otherwise.
    """
    if rule.retention_ms is None:
        raise ValueError("verdicts need a rule with a retention; use flag_duplicates")
    return _classify_records(records, rule, history).select(
        *records.columns, F.col("_verdict").alias("verdict")
    )


def to_observations(records: DataFrame, rule: DedupRule) -> DataFrame:
    """Return the state needed by later runs: one row per record with a non-null id and time, including duplicates."""
    return records.filter(
        F.col(rule.event_id).isNotNull() & F.col(rule.time).isNotNull()
    ).select(*rule.sighting_columns)


def with_retained(history: DataFrame, rule: DedupRule) -> DataFrame:
    """Add ``retained``: whether an observation can still suppress a record that arrives after all of ``history``."""
    if rule.retention_ms is None:
        return history.withColumn("retained", F.lit(True))
    timestamp_ms = to_epoch_ms(history, rule.arrival_time or rule.time)
    if not rule.scope:
        return history.withColumn(
            "retained",
            timestamp_ms
            >= history.select(F.max(timestamp_ms)).scalar() - rule.retention_ms,
        )
    scoped = history.withColumn("_scope", F.struct(*rule.scope))
    clocks = scoped.groupBy(*rule.scope).agg(F.max(timestamp_ms).alias("_clock"))
    clocks = clocks.select(F.struct(*rule.scope).alias("_scope"), "_clock")
    collected_clocks = clocks.limit(MAX_BROADCAST_CLOCKS + 1).toArrow()
    if collected_clocks.num_rows <= MAX_BROADCAST_CLOCKS:
        joined = scoped.join(
            F.broadcast(
                history.sparkSession.createDataFrame(collected_clocks, clocks.schema)
            ),
            "_scope",
        )
    else:
        joined = salted_lookup_join(
            scoped, clocks, on=["_scope"], identity=rule.sighting_columns
        )
    return joined.select(
        *history.columns,
        (timestamp_ms >= F.col("_clock") - rule.retention_ms).alias("retained"),
    )


def filter_retained_observations(history: DataFrame, rule: DedupRule) -> DataFrame:
    """Return the observations that have not expired."""
    return with_retained(history, rule).filter("retained").drop("retained")


def get_lookup_bounds(records: DataFrame, rule: DedupRule) -> LookbackFilter:
    """Return a filter covering all observations that could suppress any of these records."""
    return LookbackFilter(
        with_time_columns(records, rule), rule.keys, rule.before, rule.after
    )


def prune_observations(
    history: DataFrame, bounds: LookbackFilter, rule: DedupRule
) -> DataFrame:
    """Filter out most observations outside ``bounds`` to reduce the shuffle size for small batches."""
    return bounds.narrow(with_time_columns(history, rule)).select(*history.columns)


def get_latest_observations(history: DataFrame, rule: DedupRule) -> DataFrame:
    """Return the latest observation per scope. Rules with ``has_clock`` need these in addition to those in bounds."""
    latest = F.max_by(F.struct(*rule.sighting_columns), rule.time).alias("_latest")
    return history.groupBy(*rule.scope).agg(latest).select("_latest.*")


def _compare_with_earlier(
    records: DataFrame, rule: DedupRule, history: DataFrame | None
) -> DataFrame:
    """Return each record and history row once, with the min and max times of earlier arrivals in its cells."""
    prepared_history = (
        None
        if history is None
        else with_time_columns(history.select(*rule.sighting_columns), rule, new=False)
    )
    return with_earlier_extremes(
        partition_for_comparison(
            with_time_columns(records, rule), rule, prepared_history
        ),
        rule,
    ).filter("_home")


def _classify_records(
    records: DataFrame,
    rule: DedupRule,
    history: DataFrame | None,
    cache: CacheScope | None = None,
) -> DataFrame:
    compared = _compare_with_earlier(records, rule, history).withColumn(
        "_horizon", F.expr(f"_clock - {rule.retention_ms}")
    )
    persist = cache.keep if cache else materialize
    classified = persist(
        compared.select(
            *records.columns,
            "_new",
            "_ms",
            "_stamp",
            "_horizon",
            fast_path_verdict(rule).alias("_verdict"),
        )
    )
    return resolve_ambiguous_verdicts(
        classified.filter("_new"), classified, rule, cache
    )
