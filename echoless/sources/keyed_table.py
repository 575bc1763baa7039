"""A Parquet table that holds one row per key and supports upserts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from echoless.sources.folders import Folder, Location, read_folders
from echoless.sources.topics import WriteId

MAX_UNCOMPACTED_CHANGES = 16


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with the size of the changes rather than the table.

    Each upsert is stored as a folder of changed keys, and these are periodically compacted into a snapshot.
    ``merge`` reduces rows of ``schema`` to one per key, for example by summing or by taking the latest;
    it must be associative and commutative.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.schema = schema
        self.merge = merge
        self._changes, self._snapshots = (
            Folder(spark, str(path)) / name for name in ("changes", "snapshots")
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        folders, _ = self._state()
        return self._merged(folders)

    def upsert(self, updates_df: DataFrame, write_id: str | WriteId) -> None:
        """Atomically insert new keys and update existing ones. Repeating a ``write_id`` is a no-op.

        Only the latest batch ID is tracked per writer, however many batches it writes.
        """
        writer, batch_id = (
            WriteId(write_id, 0) if isinstance(write_id, str) else write_id
        )
        folders, last_batch_ids = self._state()
        if batch_id <= last_batch_ids.get(writer, -1):
            return
        if len(folders) > MAX_UNCOMPACTED_CHANGES:
            self._compact(folders, last_batch_ids)
        (self._changes / f"{writer}-{batch_id}").publish(self.merge(updates_df))

    def next_write(self, writer: str) -> WriteId:
        """Return the next write ID for ``writer``."""
        return WriteId(writer, self._state()[1].get(writer, -1) + 1)

    def _state(self) -> tuple[list[Folder], dict[str, int]]:
        """Return the folders that make up the table and the last committed batch ID of each writer."""
        snapshot = [
            self._snapshot(version)
            for version in self._snapshots.numbers("version")[-1:]
        ]
        compacted = snapshot[0].note()["writers"] if snapshot else {}
        deltas = [
            change
            for change in self._listed_changes()
            if change.batch > compacted.get(change.writer, -1)
        ]
        return [
            *snapshot,
            *(self._changes / f"{writer}-{batch_id}" for writer, batch_id in deltas),
        ], compacted | dict(deltas)

    def _listed_changes(self) -> list[WriteId]:
        name_parts = (name.rpartition("-") for name in self._changes.names())
        return sorted(
            WriteId(writer, int(batch_id)) for writer, _, batch_id in name_parts
        )

    def _compact(self, folders: list[Folder], last_batch_ids: dict[str, int]) -> None:
        versions = self._snapshots.numbers("version")
        self._snapshot(max(versions, default=-1) + 1).publish(
            self._merged(folders), {"writers": last_batch_ids}
        )
        # Delete folders superseded by the previous snapshot. Keep those superseded by this one for in-flight readers.
        if versions:
            superseded_batch_ids = self._snapshot(versions[-1]).note()["writers"]
            for writer, batch_id in self._listed_changes():
                if batch_id <= superseded_batch_ids.get(writer, -1):
                    (self._changes / f"{writer}-{batch_id}").discard_if_own()
            for version in versions[:-1]:
                self._snapshot(version).discard_if_own()

    def _merged(self, folders: list[Folder]) -> DataFrame:
        df = read_folders(self.spark, folders, self.schema)
        return self.merge(df) if len(folders) > 1 else df

    def _snapshot(self, version: int) -> Folder:
        return self._snapshots / f"version={version}"
