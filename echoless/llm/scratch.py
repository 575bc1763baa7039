"""Intermediate tables in the shared checkpoint folder. They truncate lineage, so executor loss reruns only one step."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from echoless.sources.folders import Folder, read_folders, create_scratch_folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be several megabytes. Small row groups bound reader and writer memory and keep files splittable.
PARQUET_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def store(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, clean up its upstream shuffle files, and read it back.

    If no folder is given, the table is retained until the application ends.
    """
    spark = df.sparkSession
    folder = folder or create_scratch_folder(spark, "table") / "rows"
    with _temporarily_enable(spark, SHUFFLE_CLEANUP_CONF):
        df.write.options(**PARQUET_OPTIONS).parquet(folder.path)
    return read_folders(spark, [folder], df.schema.toNullable())


class ScratchSpace:
    """Context manager for temporary tables that are deleted on exit."""

    def __init__(self) -> None:
        self._folders: list[Folder] = []

    def folder(self, spark: SparkSession) -> Folder:
        """Create an empty temporary folder."""
        self._folders.append(create_scratch_folder(spark, "step"))
        return self._folders[-1]

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table."""
        return store(df, self.folder(df.sparkSession) / "rows")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._folders:
            folder.discard_if_own()


@contextmanager
def _temporarily_enable(spark: SparkSession, conf_key: str) -> Iterator[None]:
    previous = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous)
