"""The physical plans have the properties that the jobs rely on at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, spark_partition_id, when

from tests.support import assert_matches_sql, configured, append_to_tables, collect_rows
from tillroll import Shop, analyses, estimates, reports
from tillroll.operators.groups import with_group_totals
from tillroll.operators.joins import join_many_to_many, join_parent
from tillroll.operators.windows import RowNumber, sliced_window
from tillroll.plans.sales import completed_lines, sales
from tillroll.sources.bucketed import save_bucketed
from tillroll.sources.published import read_published

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}
ROWS = 120_000


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with configured(spark, NO_BROADCAST_OR_COALESCE_CONF):
        yield


@pytest.fixture
def shop(spark, data_dir):
    return Shop(spark, data_dir / "sf0.001")


@pytest.fixture
def one_hot_key(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, ROWS, 1, 16).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 5_000).otherwise(0)
    )


def get_query_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", buffer.getvalue())


def largest_task_share(df):
    return max(count for _, count in collect_rows(df.groupBy("task").count())) / ROWS


def test_scans_use_predicate_pushdown_and_column_pruning(spark, shop):
    plan = get_query_plan(reports.country_yoy_growth(spark, shop))
    assert (
        "EqualTo(status,completed)" in plan
        and "GreaterThanOrEqual(order_date,2022-01-01)" in plan
    )
    assert (
        "ReadSchema: struct<order_id:bigint,quantity:bigint,unit_price:decimal(12,2)>"
        in plan
    )
    assert "unit_price" not in get_query_plan(analyses.buyer_types(spark, shop))


def test_sales_shuffles_each_table_once_and_preaggregates_line_items(shop):
    plan = get_query_plan(sales(shop))
    assert plan.count("hashpartitioning(") == 2 and "partial_try_sum" in plan


@pytest.mark.parametrize(
    "job", [reports.category_return_rates, analyses.category_completed_orders]
)
def test_order_category_aggregation_reuses_join_partitioning(spark, shop, job):
    assert "hashpartitioning(order_id, category" not in get_query_plan(job(spark, shop))


@pytest.mark.parametrize(
    "job",
    [
        analyses.daily_revenue_trend,
        analyses.cohort_value_curves,
        analyses.second_order_survival,
    ],
)
def test_series_bounds_use_subquery_to_avoid_single_partition(spark, shop, job):
    main_plan, subqueries = get_query_plan(job(spark, shop)).split(
        "===== Subqueries ====="
    )
    assert "SinglePartition" not in main_plan and "partial_max" in subqueries


def test_sketch_pairs_are_partitioned_by_category_pair(spark, shop):
    plan = get_query_plan(estimates.approx_category_buyer_overlap(spark, shop))
    assert "hashpartitioning(category_a, category_b" in plan and "Window" not in plan


def test_revenue_cube_scans_each_table_once(spark, shop):
    assert get_query_plan(analyses.revenue_cube(spark, shop)).count("ReadSchema") == 4


@pytest.mark.parametrize(
    "job", [reports.top_products_by_category, analyses.customer_top_products]
)
def test_top_n_limit_is_applied_before_shuffle(spark, shop, job):
    assert re.search(
        r"dense_rank\(\w+\), \d+, Partial", get_query_plan(job(spark, shop))
    )


def test_bucketed_tables_join_without_a_shuffle(spark, shop, data_dir):
    spark.sql("CREATE DATABASE bucketed")
    bucketed = save_bucketed(shop, "bucketed", buckets=4)
    assert "Exchange" not in get_query_plan(sales(bucketed)) + get_query_plan(
        completed_lines(bucketed)
    )
    for report in (
        reports.category_profitability,
        reports.category_return_rates,
        reports.basket_metrics,
    ):
        assert_matches_sql(report(spark, bucketed), report, data_dir / "sf0.001")


def test_sales_lines_is_idempotent_and_supports_partition_pruning(spark, shop, output):
    counts = [analyses.sales_lines(spark, shop, output).count() for _ in range(2)]
    published_df = read_published(spark, output, "sales_lines")
    assert counts == [published_df.count()] * 2
    assert re.search(
        r"PartitionFilters: .*\(month = 2023-05\)",
        get_query_plan(published_df.filter("month = '2023-05'")),
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, one_hot_key):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    df = one_hot_key.withColumn("payload", sha2(col("id").cast("string"), 256))
    with configured(spark, skew_conf):
        joined_df = join_parent(df, df.groupBy("key").count(), "key")
        result_df = joined_df.groupBy("key", "count").agg(
            F.count("*").alias("rows"), F.max("payload")
        )
        assert all(row["count"] == row.rows for row in result_df.collect())
        assert "skew=true" in get_query_plan(result_df)


def test_many_to_many_join_distributes_hot_key(spark, one_hot_key):
    right_df = spark.range(10_000).select((col("id") % 5_000).alias("key"))
    joined_df = join_many_to_many(one_hot_key, right_df, "key").withColumn(
        "task", spark_partition_id()
    )
    assert joined_df.count() == 2 * ROWS and largest_task_share(joined_df) < 2 * 0.1


def test_group_totals_distribute_hot_key(one_hot_key):
    totals_df = with_group_totals(one_hot_key, ["key"], size=F.count("*")).filter(
        col("size") > 0
    )
    assert largest_task_share(totals_df.withColumn("task", spark_partition_id())) < 0.1


def test_sliced_window_distributes_hot_key(spark, one_hot_key):
    numbered_df = sliced_window(
        one_hot_key, partition_by=["key"], order_by=["id"], position=RowNumber()
    )
    slices_df = spark.read.parquet(*numbered_df.inputFiles()).withColumnRenamed(
        "_slice", "task"
    )
    assert largest_task_share(slices_df) < 0.1


def test_revenue_cube_partition_count_scales_with_line_count(spark, tmp_path):
    def get_partition_counts(line_count):
        key_exprs = ["id AS item_id", "id DIV 3 AS order_id", "id % 7 AS product_id"]
        lines_df = spark.range(line_count).selectExpr(
            *key_exprs, "1L AS quantity", "1.00 AS unit_price"
        )
        plan = get_query_plan(
            analyses.revenue_cube(
                spark,
                Shop(spark, append_to_tables(tmp_path), shop_order_items=lines_df),
            )
        )
        counts_per_key = (
            re.findall(rf"hashpartitioning\({key}, (\d+)\)", plan)
            for key in ("order_id", "customer_id")
        )
        return [min(map(int, counts)) for counts in counts_per_key]

    assert (get_partition_counts(50_000_000), get_partition_counts(100_000_000)) == (
        [200, 200],
        [400, 400],
    )
