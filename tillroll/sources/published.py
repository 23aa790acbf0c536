"""Read the tables published by a job."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.keyed import TableStore
from tillroll.sources.versions import get_latest_version, table_path


def read_published(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Read the current rows of a table in an output folder, whether it is fully refreshed or upserted."""
    store = TableStore(spark, root)
    if table := store.declared(table_name):
        return store.read(table)
    latest = get_latest_version(spark, root)
    if latest is None or table_name not in latest.tables:
        raise FileNotFoundError(f"{table_name} has not been published in {root}")
    return spark.read.parquet(table_path(latest.folder, table_name))
