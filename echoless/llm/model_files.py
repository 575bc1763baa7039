"""Save and load fixed-size models, so that a model fitted once can score later corpora consistently."""

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from echoless.sources.folders import Folder, Location

ARRAYS_FILE = "arrays.npz"


def save_arrays(
    spark: SparkSession, path: Location, kind: str, **arrays: ArrayLike
) -> None:
    """Atomically save a model under ``path``. Raise ``FileExistsError`` if it already has a model of this ``kind``."""
    folder = Folder(spark, str(path))
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    with folder.draft() as staging_dir:
        staging_dir.write_file(ARRAYS_FILE, buffer.getvalue())
        if not staging_dir.rename_to(folder / kind):
            raise FileExistsError(f"{folder / kind} already holds a model")


def load_arrays(spark: SparkSession, path: Location, kind: str) -> dict:
    """Load the values written by ``save_arrays``, returning sequences as arrays. Pickle loading is disabled."""
    with np.load(
        io.BytesIO((Folder(spark, str(path)) / kind).read_file(ARRAYS_FILE))
    ) as arrays:
        return {
            name: array if array.ndim else array.item()
            for name, array in arrays.items()
        }
