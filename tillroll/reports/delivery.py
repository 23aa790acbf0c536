"""Compare the business reports before and after merging a delivery of staged changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, zeroifnull

from tillroll.loading.tables import merge_staged_changes
from tillroll.operators.groups import union_all
from tillroll.reports.publish import REPORTS, control_total, save_reports
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.threads import parallel_map


def reports_after_delivery(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    delivery: Source | None = None,
) -> DataFrame:
    """Merge staged changes, run the ten reports on the updated tables, and summarize how each report changed.

    Staged tables are read from ``delivery``, which defaults to ``source``. Merged tables are written to
    ``<output>/tables`` and their JSON reports to ``<output>/reports``. Returns each report's row count and control
    total before and after the merge, plus ``rows_unchanged``, the number of rows common to both versions.
    """
    shop = open_shop(spark, source)
    output = output or new_scratch_path(spark)
    merge_staged_changes(spark, shop, f"{output}/tables", delivery)
    run_args = [(shop, None), (Shop(spark, f"{output}/tables"), f"{output}/reports")]
    before, after = parallel_map(
        spark, lambda args: save_reports(*args, list(REPORTS)), run_args
    )
    return union_all(
        _compare_report(name, before[name], after[name]) for name in REPORTS
    )


def _compare_report(report: str, before: DataFrame, after: DataFrame) -> DataFrame:
    combined = before.withColumn("_is_new", lit(False)).union(
        after.withColumn("_is_new", lit(True))
    )
    old_count = col("_old")
    new_count = col("_new")
    row_counts = combined.groupBy(*before.columns).agg(
        count_if(~col("_is_new")).alias("_old"), count_if("_is_new").alias("_new")
    )
    return row_counts.select(
        lit(report).alias("report"),
        zeroifnull(F.sum(old_count)).alias("rows_before"),
        zeroifnull(F.sum(new_count)).alias("rows_after"),
        zeroifnull(F.sum(least(old_count, new_count))).alias("rows_unchanged"),
        control_total(report, old_count).alias("total_before"),
        control_total(report, new_count).alias("total_after"),
    )
