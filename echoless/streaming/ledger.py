"""Job state persisted across micro-batches.

State is stored in one Parquet folder per micro-batch rather than in Spark's state store, which pins each key to one
task for the life of the query. As a table, it can use the regular operators, which split hot keys in every batch.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from echoless.functions.time import to_epoch_ms
from echoless.operators.sliding import TIME_BUCKET_MS, LookbackFilter
from echoless.sources.folders import Folder, read_folders
from echoless.streaming.job import MicroBatch

# The leading underscore hides the summary from readers of the batch's data files.
SUMMARY_FOLDER = "_outline/rows"


@dataclass(frozen=True)
class StateLayout:
    """Describes state rows: within each ``scope``, they expire in ``age`` order and are looked up by ``time``."""

    schema: StructType
    age: str
    time: str
    scope: Sequence[str] = ()


class StateStore:
    """A micro-batch's view of the job state, used to read rows from earlier batches and write its own.

    The summary in ``outline`` holds the latest retained row per batch, scope and ten-minute bucket. It alone
    determines which batches have expired and which are in the lookback range, so no other batches are scanned.
    Unless ``keep_expired`` is set, expired batches written by this process are deleted.
    """

    def __init__(
        self,
        folder: Folder,
        batch: MicroBatch,
        layout: StateLayout,
        keep_expired: bool = False,
    ):
        self._folder = folder
        self._batch = batch
        self._layout = layout
        self._schema = StructType([*layout.schema, StructField("batch", LongType())])
        metadata = (
            self._entry(batch.number - 1).note()
            if batch.number
            else {"live": [], "expired": [], "facts": {}}
        )
        self.facts: dict = metadata["facts"]
        self.outline: DataFrame | None = None
        self._known = self._live = metadata["live"]
        self._oldest: dict[int, int | None] = dict(metadata.get("oldest", ()))
        self._entry(batch.number - 2).discard_part_if_own(SUMMARY_FOLDER)
        if not keep_expired:
            for batch_id in metadata["expired"]:
                self._entry(batch_id).discard_if_own()

    def recall(
        self,
        retention_filter: Callable[[DataFrame], DataFrame],
        lookback: LookbackFilter | None = None,
        skip: Collection[int] = (),
    ) -> DataFrame | None:
        """Load the rows within ``lookback`` from batches in which any row passes ``retention_filter``.

        Batches in ``skip`` are not read. Return None if no batch qualifies.
        """
        if not self._live:
            return None
        time_col = self._layout.time
        self.outline = self._batch.store(retention_filter(self._extended_outline()))
        in_range = (
            F.lit(True) if lookback is None else lookback.covers(self.outline, time_col)
        )
        in_range_by_batch = dict(
            self.outline.groupBy("batch").agg(F.bool_or(in_range)).collect()
        )
        self._live = sorted(in_range_by_batch)
        ids_to_read = [
            batch_id
            for batch_id in self._live
            if in_range_by_batch[batch_id] and batch_id not in skip
        ]
        return (
            self._read(ids_to_read).filter(in_range).drop("batch")
            if ids_to_read
            else None
        )

    def live_rows(self, skip: Collection[int] = ()) -> DataFrame:
        """Return all rows from earlier batches not known to have expired, excluding the batches in ``skip``."""
        return self._read(
            [batch_id for batch_id in self._live if batch_id not in skip]
        ).drop("batch")

    def note_oldest(self, oldest_ms: int | None) -> None:
        """Set the oldest timestamp of this batch's rows tracked for expiry, or None if none. Call before ``record``."""
        self._oldest[self._batch.number] = oldest_ms

    def not_due(self, cutoff_ms: float) -> set[int]:
        """Return the IDs of batches known to have no tracked rows older than ``cutoff_ms``."""
        return {
            batch_id
            for batch_id, oldest_ms in self._oldest.items()
            if oldest_ms is None or oldest_ms >= cutoff_ms
        }

    def record(self, df: DataFrame, job_metadata: dict | None = None) -> None:
        """Save this batch's rows and ``job_metadata`` for the next batch. Every batch must call ``recall``, then this."""
        live_ids = [*self._live, self._batch.number]
        expired_ids = sorted(set(self._known) - set(self._live))
        oldest_by_batch = [
            (batch_id, self._oldest[batch_id])
            for batch_id in live_ids
            if batch_id in self._oldest
        ]
        if not self._entry(self._batch.number).exists():
            with self._folder.draft() as staging_dir:
                df.write.parquet(staging_dir.path)
                if self.outline is not None:
                    self.outline.write.parquet((staging_dir / SUMMARY_FOLDER).path)
                staging_dir.write_note(
                    {
                        "live": live_ids,
                        "expired": expired_ids,
                        "oldest": oldest_by_batch,
                        "facts": job_metadata or {},
                    }
                )
                staging_dir.rename_to(self._entry(self._batch.number))

    def _extended_outline(self) -> DataFrame:
        """Return the summary saved by the previous batch, extended to cover that batch's own rows."""
        layout = self._layout
        previous_id = self._batch.number - 1
        df = self._read([previous_id])
        summary_dir = self._entry(previous_id) / SUMMARY_FOLDER
        time_buckets = df.groupBy(
            *layout.scope, F.floor(to_epoch_ms(df, layout.time) / TIME_BUCKET_MS)
        )
        latest_df = time_buckets.agg(
            F.max_by(F.struct(*df.columns), layout.age).alias("_newest")
        ).select("_newest.*")
        return latest_df.union(
            read_folders(
                self._folder.spark,
                [summary_dir] if summary_dir.exists() else [],
                self._schema,
            )
        )

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        return read_folders(
            self._folder.spark,
            list(map(self._entry, batch_ids)),
            self._schema,
            base=self._folder,
        )

    def _entry(self, batch_id: int) -> Folder:
        return self._folder / f"batch={batch_id}"


def find_expired_state(state_dir: Folder) -> list[Folder]:
    """Return the state folders a job will never read again: previous runs and expired state store batches.

    The library deletes only what the current process wrote. This lists the rest for the folder's owner to clean up.
    """
    run_dirs = [state_dir / f"run={run_no}" for run_no in state_dir.numbers("run")]
    expired_dirs = run_dirs[:-1]
    for store_dir in run_dirs[-1].children() if run_dirs else ():
        batch_ids = store_dir.numbers("batch")
        # The last batch may be replayed, which requires the state of the batch before it.
        live_ids = (
            (store_dir / f"batch={batch_ids[-2]}").note()["live"]
            if batch_ids[1:]
            else ()
        )
        expired_dirs += [
            store_dir / f"batch={n}"
            for n in sorted(set(batch_ids[:-1]).difference(live_ids))
        ]
    return expired_dirs
