"""Utilities for Python code that runs inside Spark tasks."""

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tillroll.sources.files import HadoopPath, TemporaryFolder
from tillroll.sources.scratch import get_shared_folder

_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package source to the executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_to:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("tillroll", files("tillroll"))]
        for name, entry in pending:
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = (
        f"{TemporaryFolder(spark, get_shared_folder(spark)).uri()}/tillroll-source.zip"
    )
    HadoopPath(spark, path).create(zip_buffer.getvalue())
    sc.addPyFile(path)
    _shipped_to.add(sc.applicationId)


def slice_text_batch(
    texts: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 2048
) -> Iterator[pa.Array]:
    """Split a batch into chunks of whole texts, so that memory use scales with ``max_bytes`` rather than batch size.

    Null texts become empty strings. A text larger than ``max_bytes`` gets its own chunk.
    """
    offsets = np.r_[
        0, np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    ]
    start = 0
    while start < len(texts):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right"))
            - 1
            - start
        )
        num_rows = min(max(rows_within_limit, 1), max_rows)
        yield texts.slice(start, num_rows).fill_null("")
        start += num_rows


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a 2D NumPy array."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a 2D NumPy array to an Arrow list column."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
