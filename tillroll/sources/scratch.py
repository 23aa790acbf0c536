"""Intermediate tables, stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession

from tillroll.sources.files import TemporaryFolder

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. It must be configured unless Spark runs in local mode."""
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, scoped to the active ``scratch_scope`` or else the application."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid4().hex}"


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    parent = get_shared_folder(spark)
    if (app_id, parent) not in _application_folders:
        _application_folders[app_id, parent] = TemporaryFolder(spark, parent).path
    return _application_folders[app_id, parent]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they do not accumulate in a long-lived session.

    Any DataFrame built inside the block must be written or collected before the block exits.
    """
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def write_and_read(
    rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back, truncating their lineage.

    Unlike a cache, a written table survives executor loss. It also gives Spark accurate size statistics and
    allows column pruning in downstream steps.
    """
    return write_and_read(rows, new_scratch_path(rows.sparkSession))


def collect_aggregates(rows: DataFrame, /, **aggregates: Column) -> Row:
    """Compute global aggregates over ``rows`` and collect them as a single Row."""
    return rows.agg(*(expr.alias(name) for name, expr in aggregates.items())).first()
