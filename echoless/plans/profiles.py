"""Data profiles, approximate statistics and learned parameters for sizing and tuning the jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from echoless.model import RECORD
from echoless.operators import sketches
from echoless.operators.learning import estimate_duplicate_risk, estimate_dedup_window
from echoless.operators.profiles import profile_lateness, profile_partitions
from echoless.operators.records import union_with_label
from echoless.plans.dedup import EARLIER_SQL, MATCH_SQL
from echoless.sources.folders import read_folders, create_scratch_folder
from echoless.sources.tables import read_table


def _read_topic_logs(spark: SparkSession, folder: str) -> DataFrame:
    return union_with_label(
        "topic",
        **{
            name: read_table(spark, folder, f"{name}_log")
            for name in ("input", "left", "right")
        },
    )


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each input partition's offset range, volume and most frequent key to detect skew before running a job."""
    return profile_partitions(read_table(spark, folder, "input_log"))


PARTITION_PROFILE_SQL = """
SELECT partition_no, count(*) AS n_records, count(*) - count(rec_key) AS n_keyless, count(DISTINCT rec_key) AS n_keys,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       CAST(coalesce(sum(strlen(rec_value)), 0) AS BIGINT) AS value_bytes,
       first(rec_key ORDER BY n DESC, rec_key) AS top_key, max(n) AS top_key_records
FROM (SELECT *, count(rec_key) OVER (PARTITION BY partition_no, rec_key) AS n FROM input_log)
GROUP BY partition_no
"""


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each topic's event-time lateness against the dedup half-window, dedup retention and join retention."""
    return profile_lateness(_read_topic_logs(spark, folder))


LATENESS_PROFILE_SQL = """
WITH lateness AS (
    SELECT *, max(epoch_ms(event_ts)) OVER (PARTITION BY topic, partition_no ORDER BY offset_no)
              - epoch_ms(event_ts) AS late
    FROM (SELECT 'input' AS topic, * FROM input_log
          UNION ALL BY NAME SELECT 'left' AS topic, * FROM left_log
          UNION ALL BY NAME SELECT 'right' AS topic, * FROM right_log)
)
SELECT topic, partition_no, count(*) FILTER (event_ts IS NULL) AS n_untimed, count(*) FILTER (late = 0) AS n_in_order,
       count(*) FILTER (late BETWEEN 1 AND 150000) AS n_within_reach,
       count(*) FILTER (late BETWEEN 150001 AND 3600000) AS n_within_hour,
       count(*) FILTER (late BETWEEN 3600001 AND 86400000) AS n_within_day,
       count(*) FILTER (late > 86400000) AS n_beyond_day, max(late) AS max_lateness_ms
FROM lateness GROUP BY ALL
"""


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct ID counts per arrival date and overall from persisted, mergeable daily sketches."""
    sketch_dir = create_scratch_folder(spark, "sketches") / "daily"
    daily_sketches = sketches.build_daily_id_sketches(
        read_table(spark, folder, "input_log")
    )
    sketch_dir.publish(daily_sketches, partition_by=["arrival_date"])
    return sketches.estimate_distinct_ids(
        read_folders(spark, [sketch_dir], daily_sketches.schema)
    )


def approx_heavy_ids(
    spark: SparkSession, folder: str, min_support: float = 0.002
) -> DataFrame:
    """Find heavy-hitter keys and IDs that could overload a stage, using bounded memory."""
    return sketches.find_heavy_hitters(
        read_table(spark, folder, "input_log"),
        min_support,
        key="rec_key",
        value="rec_value",
    )


HEAVY_HITTERS_SQL = """
SELECT field_name, item, count(*) AS est_records,
       CAST(sum(count(*)) OVER (PARTITION BY field_name) AS BIGINT) AS n_total
FROM (SELECT 'key' AS field_name, rec_key AS item FROM input_log UNION ALL SELECT 'value', rec_value FROM input_log)
WHERE item IS NOT NULL GROUP BY field_name, item QUALIFY 500 * est_records >= n_total
"""


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each topic's arrival delay percentiles to help set dedup and join state retention."""
    return sketches.estimate_delay_quantiles(
        _read_topic_logs(spark, folder), [500, 900, 990, 999]
    )


def approx_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the input log using a compact, approximate set of IDs.

    All duplicates are removed, but some non-duplicates may be dropped as false positives.
    """
    return sketches.drop_probable_duplicates(
        read_table(spark, folder, "input_log")
    ).select(*RECORD)


def approx_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily key overlap between the request and reply logs to check whether a join can produce matches."""
    return sketches.estimate_key_overlap(
        read_table(spark, folder, "left_log"), read_table(spark, folder, "right_log")
    )


def sample_by_event_id(
    spark: SparkSession, folder: str, fraction: float = 0.1
) -> DataFrame:
    """Sample IDs deterministically, keeping all records for each, so window sizes can be tested on a smaller log."""
    return sketches.sample_ids(read_table(spark, folder, "input_log"), fraction)


def learn_dedup_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the deduplication window that best separates retries from legitimate repeat events in the input log."""
    return estimate_dedup_window(read_table(spark, folder, "input_log"))


def learn_duplicate_risk(
    spark: SparkSession,
    folder: str,
    train_cutoff: datetime = datetime(2025, 3, 8, tzinfo=UTC),
) -> DataFrame:
    """Estimate the probability that each sender's future records are duplicates, to help triage faulty producers."""
    return estimate_duplicate_risk(read_table(spark, folder, "input_log"), train_cutoff)


SENDER_RISK_SQL = f"""
WITH labelled AS (
    SELECT rec_key, arrived_ts >= TIMESTAMPTZ '2025-03-08 00:00:00+00' AS is_test,
           EXISTS (FROM input_log s WHERE {MATCH_SQL} AND {EARLIER_SQL}) AS is_duplicate
    FROM input_log r
), overall AS (
    SELECT (count(*) FILTER (is_duplicate) + 1) / (count(*) + 2) FROM labelled WHERE NOT is_test
)
SELECT rec_key, count(*) FILTER (is_test) AS n_test, count(*) FILTER (is_test AND is_duplicate) AS n_test_duplicates,
       (count(*) FILTER (is_duplicate AND NOT is_test) + 10 * (FROM overall))
       / (count(*) FILTER (NOT is_test) + 10) AS risk
FROM labelled GROUP BY rec_key HAVING n_test > 0
"""
