"""Session settings read by the library. They affect execution but never change results."""

from pyspark.sql import SparkSession

ROWS_PER_GROUP_KEY = "spark.echoless.rowsPerGroup"
ROWS_PER_BATCH_KEY = "spark.echoless.rowsPerBatch"
BROKER_SERVERS_KEY = "spark.echoless.brokerServers"

# Splits are smaller than a group because they are hash-partitioned across tasks, and smaller ones balance better.
SPLITS_PER_GROUP = 2
GROUPS_PER_TASK = 5


def get_rows_per_group(spark: SparkSession) -> int:
    """Return the row count above which a key, partition or duplicate group is split across tasks."""
    return _get_positive_int_conf(spark, ROWS_PER_GROUP_KEY, 100_000)


def get_sort_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the task count for sorting ``n_rows`` at a few groups per task, or None if one task per core is enough."""
    min_tasks = -(-n_rows // (GROUPS_PER_TASK * get_rows_per_group(spark)))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(min_tasks, n_partitions)
        if min_tasks > min(n_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows whose 8-byte hashes may be broadcast."""
    return 10 * get_rows_per_group(spark)


def rows_per_batch(spark: SparkSession) -> int:
    """Return the micro-batch size used to replay a stored log."""
    return _get_positive_int_conf(spark, ROWS_PER_BATCH_KEY, 2_000_000_000)


def get_broker_servers(spark: SparkSession) -> str | None:
    """Return the Kafka bootstrap servers, or None if topics are file-backed."""
    return spark.conf.get(BROKER_SERVERS_KEY, None)


def _get_positive_int_conf(spark: SparkSession, key: str, default: int) -> int:
    value = int(spark.conf.get(key, str(default)))
    if value < 1:
        raise ValueError(f"{key} must be at least 1, not {value}")
    return value
