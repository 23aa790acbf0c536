"""Version retention: free the storage used by superseded table versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, map_from_arrays

from tillroll.loading.tables import merge_staged_changes
from tillroll.operators.groups import union_all
from tillroll.schema import INTEGER, TABLES, Table
from tillroll.sources.files import HadoopPath, remove_owned_folder
from tillroll.sources.scratch import materialize, new_scratch_path
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.sources.versions import (
    Version,
    get_latest_version,
    list_superseded_versions,
    table_path,
)


def expire_versions(spark: SparkSession, output: str, keep: int = 1) -> DataFrame:
    """List and expire the versions of any job's ``output`` that the latest ``keep`` versions do not depend on.

    Only folders written by the current run are deleted. Folders from earlier runs are listed with ``removed``
    set to false, and can safely be expired by a storage lifecycle policy. This operation is idempotent.
    """
    superseded = list_superseded_versions(spark, output, keep)
    rows = [
        (version.number, version.folder, remove_owned_folder(spark, version.folder))
        for version in superseded
    ]
    return spark.createDataFrame(rows, "version long, folder string, removed boolean")


def load_deliveries(
    spark: SparkSession,
    source: Source,
    deliveries: Sequence[Source],
    output: str | None = None,
    keep: int = 1,
) -> DataFrame:
    """Load deliveries in sequence and expire the superseded versions of the five tables.

    Each delivery, even an empty one, is merged into the previous version. Versions are expired after every load,
    so this run never stores more than ``keep + 1`` of its own. Returns one row per version and table with its
    ``row_count``, ``rows_changed``, and the ``rows_left`` in storage after the final load.
    """
    if not deliveries or keep < 1:
        raise ValueError("At least one delivery must be given, and one version kept")
    current_shop = open_shop(spark, source)
    output = output or new_scratch_path(spark)
    loads = []
    for delivery in deliveries:
        report = materialize(
            merge_staged_changes(spark, current_shop, output, delivery)
        )
        loads.append((report, get_latest_version(spark, output)))
        current_shop = Shop(spark, output)
        expire_versions(spark, output, keep)
    return union_all(
        report.select(
            lit(load_number).cast(INTEGER).alias("version"),
            "table_name",
            col("rows_after").alias("row_count"),
            (col("inserted") + col("updated")).alias("rows_changed"),
            _stored_row_counts(spark, version)[col("table_name")].alias("rows_left"),
        )
        for load_number, (report, version) in enumerate(loads, 1)
    )


def _stored_row_counts(spark: SparkSession, version: Version) -> Column:
    """Return a map column from table name to the number of rows still stored in this version."""

    def count_rows(table: Table) -> Column:
        path = table_path(version.folder, table.stored_name)
        return lit(
            spark.read.parquet(path).count() if HadoopPath(spark, path).exists() else 0
        ).cast(INTEGER)

    return map_from_arrays(
        lit([table.name for table in TABLES]), array(*map(count_rows, TABLES))
    )
