"""SparkSession builder and tuning configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

TUNING_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    # Split partitions skewed by a hot customer or product key, even if that adds a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting both sides when every partition of one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rows are a few integers that compress well, so even a small shuffle benefits from multiple cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Micro-batches and iterations repeat the same plans; the default cache is too small for their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillroll", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``TUNING_CONFIG`` applied, overridden by ``settings``.

    The master, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to the cluster
    configuration. The jobs produce the same results in any session and never change its settings.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**TUNING_CONFIG, **(settings or {})})
        .getOrCreate()
    )
