"""Folder operations and atomic writes on the cluster's shared file system.

Each write goes to a hidden staging folder and is committed with a single rename. This requires a file system with
atomic directory renames, such as HDFS, NFS or an object store with a hierarchical namespace.
"""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from pathlib import PurePath

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

METADATA_FILE = "_note.json"

# Hadoop's local file system checks for the target and renames in two separate steps, so renames can race.
_rename_lock = threading.Lock()
# Folders created by this process. The library never deletes any others.
_owned_paths: set[str] = set()


@dataclass(frozen=True)
class Folder:
    """A handle to a folder that may not exist yet. ``folder / name`` returns a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not use Hadoop's default file system."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def make(self) -> None:
        """Create the folder if it is missing."""
        self._file_system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def children(self) -> list[Folder]:
        return [self / name for name in self.names()]

    def numbers(self, key: str) -> list[int]:
        """Return the integer values of the entries named ``key=value``, in ascending order."""
        prefix = f"{key}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def note(self) -> dict:
        """Read the JSON metadata published with the folder."""
        return json.loads(self.read_file(METADATA_FILE))

    def read_file(self, name: str) -> bytes:
        """Read a small file from the folder."""
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, metadata: dict) -> None:
        self.write_file(METADATA_FILE, json.dumps(metadata).encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file to the folder."""
        stream = self._file_system.create((self / name)._location)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(
        self,
        rows: DataFrame | None,
        metadata: dict | None = None,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Atomically create the folder with the given rows and metadata. If it exists, do nothing and return False."""
        if self.exists():
            return False
        with Folder(
            self.spark, self._location.getParent().toString()
        ).draft() as staging_dir:
            if rows is not None:
                rows.write.partitionBy(*partition_by).parquet(staging_dir.path)
            if metadata is not None:
                staging_dir.write_note(metadata)
            return staging_dir.rename_to(self)

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a new hidden staging subfolder, which is deleted on exit unless it was renamed."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        _owned_paths.add(staging_dir.path)
        try:
            yield staging_dir
        finally:
            staging_dir.discard_if_own()

    def rename_to(self, target: Folder) -> bool:
        """Rename a staging folder to ``target``. If concurrent writers use the same target, only one gets True."""
        hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
        no_overwrite = self.spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 0
        )
        file_context = hadoop_fs.FileContext.getFileContext(
            self._file_system.getUri(), self._configuration
        )
        with _rename_lock:
            try:
                file_context.rename(self._location, target._location, no_overwrite)
            except Py4JJavaError:
                if target.exists() and self.exists():
                    return False
                raise
        if self.path in _owned_paths:
            _owned_paths.add(target.path)
        return True

    def discard_if_own(self) -> None:
        """Delete the folder only if this process created it."""
        if self.path in _owned_paths:
            self._file_system.delete(self._location, True)
            self._file_system.cancelDeleteOnExit(self._location)
            _owned_paths.discard(self.path)

    def discard_part_if_own(self, name: str) -> None:
        """Delete an entry published with the folder, only if this process published it."""
        if self.path in _owned_paths:
            self._file_system.delete((self / name)._location, True)

    @cached_property
    def _configuration(self):
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self._configuration)


Location = str | PurePath | Folder


def find_first_missing_number(get_folder: Callable[[int], Folder]) -> int:
    """Return the lowest number whose folder does not exist. Uses exponential search, so numbering must have no gaps."""
    limit = 1
    while get_folder(limit - 1).exists():
        limit *= 2
    return bisect_left(
        range(limit - 1),
        True,
        limit // 2,
        key=lambda number: not get_folder(number).exists(),
    )


def read_folders(
    spark: SparkSession,
    folders: Sequence[Folder],
    schema: StructType | str,
    base: Folder | None = None,
) -> DataFrame:
    """Read zero or more Parquet folders. Path segments like ``day=3`` under ``base`` become partition columns."""
    if folders:
        reader = spark.read.schema(schema).options(
            **({"basePath": base.path} if base else {})
        )
        return reader.parquet(*(folder.path for folder in folders))
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir`` that every executor can reach. It goes when the application ends."""
    folder = (
        Folder(spark, _get_checkpoint_root(spark))
        / f"echoless-{purpose}-{uuid.uuid4().hex}"
    )
    folder.make()
    _owned_paths.add(folder.path)
    folder._file_system.deleteOnExit(folder._location)
    return folder


def resolve_work_folder(spark: SparkSession, path: Location | None) -> Folder:
    """Return the folder at ``path``, or a new scratch folder if ``path`` is None."""
    return (
        create_scratch_folder(spark, "work")
        if path is None
        else Folder(spark, str(path))
    )


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write rows to a scratch table and read them back, to truncate lineage and survive executor loss."""
    folder = folder or create_scratch_folder(rows.sparkSession, "table")
    rows.write.mode("append").parquet(folder.path)
    return read_folders(rows.sparkSession, [folder], rows.schema)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="echoless-"))
    return sc.getCheckpointDir()
