"""Replay stored data through streaming jobs, as in a backfill."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from math import ceil
from typing import Protocol

from pyspark.sql import DataFrame

from echoless.operators.running import sample_range_bounds, with_range_id
from echoless.settings import rows_per_batch
from echoless.sources.folders import Folder
from echoless.sources.tables import ParquetSource, table_source


class Job(Protocol):
    def run_available(self) -> None:
        """Process all currently available input."""


class AppendOnlySource(Protocol):
    """A dataset that grows by appending immutable parts, such as files or commits."""

    def read_new(
        self, known_parts: Collection[str | int]
    ) -> tuple[DataFrame, list[str | int]]:
        """Return the rows and identifiers of all parts not in ``known_parts``."""


class Replay:
    """Replays stored inputs as streams ordered by ``order``, regardless of the row order in their files.

    Parts not yet ingested by a replay with the same ``work_dir`` are staged there in micro-batches of
    ``spark.echoless.rowsPerBatch`` rows, which are released to the streams one at a time. A replay therefore resumes
    where the previous one stopped, and newly added rows are processed after all earlier ones.
    """

    def __init__(
        self, work_dir: Folder, order: Sequence[str], **inputs: AppendOnlySource
    ):
        self._folder = work_dir / "replay"
        self._names = list(inputs)
        manifests = [
            self._intake(intake_id).note()
            for intake_id in self._folder.numbers("intake")
        ]
        self._is_resumed = bool(manifests)
        tables, new_parts = {}, {}
        for name, source in inputs.items():
            tables[name], new_parts[name] = source.read_new(
                {part for manifest in manifests for part in manifest[name]}
            )
            self._released(name).make()
        if any(new_parts.values()):
            with self._folder.draft() as staging_dir:
                _write_micro_batches(tables, order, staging_dir)
                staging_dir.write_note(new_parts)
                staging_dir.rename_to(self._intake(len(manifests)))
        self.sources = [
            ParquetSource(
                work_dir.spark,
                self._released(name).path,
                df.schema.toNullable().toDDL(),
            )
            for name, df in tables.items()
        ]

    @classmethod
    def of_tables(
        cls, work_dir: Folder, data_dir: str, order: Sequence[str], *names: str
    ) -> Replay:
        """Create a replay of the named tables in ``data_dir``."""
        return cls(
            work_dir,
            order,
            **{name: table_source(work_dir.spark, data_dir, name) for name in names},
        )

    def drive(self, *jobs: Job) -> None:
        """Release all pending micro-batches, running the jobs to completion in the given order after each one."""

        def run_jobs() -> None:
            for job in jobs:
                job.run_available()

        if self._is_resumed:
            run_jobs()
        for intake_id in self._folder.numbers("intake"):
            intake_dir = self._intake(intake_id)
            for slice_id in sorted(
                {
                    slice_id
                    for name in self._names
                    for slice_id in (intake_dir / name).numbers("slice")
                }
            ):
                for name in self._names:
                    if (slice_dir := intake_dir / name / f"slice={slice_id}").exists():
                        slice_dir.rename_to(
                            self._released(name) / f"slice-{intake_id}-{slice_id}"
                        )
                run_jobs()

    def _intake(self, intake_id: int) -> Folder:
        return self._folder / f"intake={intake_id}"

    def _released(self, name: str) -> Folder:
        return self._folder / "released" / name


def _write_micro_batches(
    tables: dict[str, DataFrame], order: Sequence[str], output_dir: Folder
) -> None:
    """Write all tables as micro-batches, range-partitioned on ``order`` with shared boundaries."""
    sort_keys_df = reduce(
        DataFrame.union, (df.select(*order) for df in tables.values())
    )
    n_rows = sort_keys_df.count()
    bounds = sample_range_bounds(
        sort_keys_df, order, n_rows, ceil(n_rows / rows_per_batch(output_dir.spark))
    )
    for name, df in tables.items():
        if bounds:
            sliced_df = with_range_id(df, order, bounds).withColumnRenamed(
                "_range", "slice"
            )
            sliced_df.write.partitionBy("slice").parquet((output_dir / name).path)
        else:
            # Avoid partitionBy, which sorts the rows even when the partition column is constant.
            df.write.parquet((output_dir / name / "slice=0").path)
