"""Persist deduplication state across batch runs in a ledger of observations."""

from pyspark.sql import DataFrame, SparkSession

from echoless.operators.dedup import (
    drop_duplicates,
    filter_retained_observations,
    to_observations,
)
from echoless.operators.rule import PARTITION_RULE, DedupRule
from echoless.sources.cache import CacheScope
from echoless.sources.folders import Folder, Location, read_folders
from echoless.sources.tables import SCHEMAS, ParquetSource


def to_ledger_rows(seen_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project per-partition observations onto the ledger schema and drop duplicate rows."""
    return seen_df.selectExpr(
        "partition_no", "rec_value AS event_id", "event_ts AS seen_ts", *extra_exprs
    ).distinct()


def save_ledger(seen_df: DataFrame, path: Location) -> None:
    """Write observations to a new ledger. An existing ledger is left unchanged."""
    Folder(seen_df.sparkSession, str(path)).publish(to_ledger_rows(seen_df))


def load_ledger(spark: SparkSession, path: Location) -> DataFrame:
    """Read a ledger as prior observations, in the schema that the deduplication operators expect."""
    ledger_df = ParquetSource(spark, str(path), SCHEMAS["seen_changelog"]).read()
    return ledger_df.selectExpr(
        "event_id AS rec_value", "partition_no", "seen_ts AS event_ts"
    )


def resume_from_ledger(
    log_df: DataFrame,
    seen_df: DataFrame,
    output_path: Location,
    next_ledger_path: Location,
    rule: DedupRule = PARTITION_RULE,
) -> DataFrame:
    """Deduplicate ``log_df`` with ``seen_df`` as prior state, write and return the result, and save the next ledger.

    Each write is atomic, so an interrupted run can safely be retried.
    """
    output_folder = Folder(log_df.sparkSession, str(output_path))
    if not output_folder.exists():
        with CacheScope() as cache:
            output_folder.publish(drop_duplicates(log_df, rule, seen_df, cache))
    save_ledger(
        filter_retained_observations(
            to_observations(log_df, rule).unionByName(seen_df), rule
        ),
        next_ledger_path,
    )
    return read_folders(log_df.sparkSession, [output_folder], log_df.schema)
