"""Scoped caching and checkpointing of DataFrames."""

from typing import Self

from pyspark.sql import DataFrame

from echoless.sources.folders import Folder, materialize, create_scratch_folder

# Lets AQE coalesce a small cached result into a few partitions, reducing the number of tasks and output files.
ADAPTIVE_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


class CacheScope:
    """Context manager that caches DataFrames until exit. Spark recomputes cached partitions after executor loss."""

    def __init__(self) -> None:
        self._kept: list[DataFrame] = []
        self._stored: list[Folder] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame for reuse until the context exits."""
        if not df.is_cached:
            conf = df.sparkSession.conf
            previous_value = conf.get(ADAPTIVE_PARTITIONS)
            conf.set(ADAPTIVE_PARTITIONS, "true")
            try:
                self._kept.append(df.persist())
            finally:
                conf.set(ADAPTIVE_PARTITIONS, previous_value)
        return df

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a scratch table until the context exits. Unlike ``keep``, this truncates lineage."""
        self._stored.append(create_scratch_folder(df.sparkSession, "table"))
        return materialize(df, self._stored[-1])

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in reversed(self._kept):
            df.unpersist()
        for folder in self._stored:
            folder.discard_if_own()


class IterationCheckpoint:
    """Rolling checkpoint for a loop in which each iteration depends only on the previous one."""

    def __init__(self) -> None:
        self._current: Folder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Write a new checkpoint, then delete the previous one."""
        previous_dir, self._current = self._current, create_scratch_folder(
            df.sparkSession, "pass"
        )
        checkpointed_df = materialize(df, self._current)
        if previous_dir:
            previous_dir.discard_if_own()
        return checkpointed_df
