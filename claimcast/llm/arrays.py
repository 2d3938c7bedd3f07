"""Save and load a fitted model's arrays as a single file on any file system that Spark supports."""

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from claimcast import workspace


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write named arrays in NumPy's ``.npz`` format."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    workspace.put_bytes(spark, path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read the named arrays written by ``save_arrays``."""
    return dict(np.load(io.BytesIO(workspace.read_bytes(spark, path))))
