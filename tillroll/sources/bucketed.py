"""Bucketed catalog tables for joining orders to their lines and returns without a shuffle.

That join is the largest cost of nearly every analysis. When the tables are loaded once and queried many
times, it is cheaper to shuffle once at write time.
"""

from pyspark.sql import SparkSession

from tillroll.schema import TABLES
from tillroll.sources.shop import Shop

BUCKET_KEY = "order_id"


def save_bucketed(shop: Shop, database: str, buckets: int) -> Shop:
    """Save the five tables to ``database`` and open them. The tables must not already exist.

    Choose ``buckets`` so that one task can process a bucket of order lines. Buckets cannot be split, so this
    layout is unsuitable for skewed data where a single order has a large share of all lines.
    """
    for table in TABLES:
        df = shop.stored(table)
        table_name = f"{database}.{table.stored_name}"
        if BUCKET_KEY in table.columns:
            # Repartition by the bucket key to write one file per bucket instead of one per bucket per task.
            df.repartition(buckets, BUCKET_KEY).write.bucketBy(
                buckets, BUCKET_KEY
            ).saveAsTable(table_name, "parquet")
        else:
            df.write.saveAsTable(table_name, "parquet")
    return open_bucketed(shop.spark, database)


def open_bucketed(spark: SparkSession, database: str) -> Shop:
    """Open the tables written by ``save_bucketed``."""
    tables = {
        table.stored_name: spark.table(f"{database}.{table.stored_name}")
        for table in TABLES
    }
    return Shop(spark, bucketed_by_order=True, **tables)
