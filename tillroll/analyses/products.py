"""Product-level sales analyses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tillroll.functions.dates import format_month_number
from tillroll.functions.money import cents_to_amount, cents_to_amounts
from tillroll.functions.ratios import ratio
from tillroll.operators.groups import sum_columns, with_group_totals
from tillroll.operators.windows import DenseRank, sliced_window
from tillroll.plans.products import catalogue, profit_cents, with_category
from tillroll.plans.sales import completed_lines, with_month
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Source, open_shop


def product_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return units, revenue, profit, buyer count, category share and last sale date for every catalogue product.

    Products that never sold are included, with zeros.
    """
    shop = open_shop(spark, source)
    product_sales = (
        completed_lines(shop)
        .groupBy("product_id")
        .agg(
            *sum_columns("quantity", "revenue_cents"),
            count_distinct("customer_id").alias("buyer_count"),
            F.max("order_date").alias("last_sold"),
        )
    )
    products = materialize(
        catalogue(shop)
        .select("product_id", "category", "cost_cents")
        .join(product_sales, "product_id", "left")
        .fillna(0, ["quantity", "revenue_cents", "buyer_count"])
    )
    return with_group_totals(
        products, ["category"], category_cents=F.sum("revenue_cents")
    ).select(
        "product_id",
        "category",
        col("quantity").alias("units_sold"),
        cents_to_amount("revenue_cents").alias("total_revenue"),
        cents_to_amount(profit_cents()).alias("total_profit"),
        "buyer_count",
        ratio("revenue_cents", "category_cents").alias("category_share"),
        "last_sold",
    )


def product_rank_movers(spark: SparkSession, source: Source) -> DataFrame:
    """Track month-over-month changes in each product's revenue rank within its category.

    Equal revenues share a dense rank. ``prev_rank`` is null unless the product sold in the previous calendar month.
    """
    shop = open_shop(spark, source)
    monthly_revenue = (
        with_month(completed_lines(shop))
        .groupBy("product_id", "month")
        .agg(*sum_columns("revenue_cents"))
    )
    ranked = sliced_window(
        with_category(monthly_revenue, shop),
        partition_by=["month", "category"],
        order_by=["revenue_cents"],
        descending=True,
        tie_break=["product_id"],
        rank_in_category=DenseRank(),
    )
    previous_month_window = (
        Window.partitionBy("product_id").orderBy("month").rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "prev_rank", F.max("rank_in_category").over(previous_month_window)
    ).select(
        "product_id",
        format_month_number("month").alias("month"),
        "category",
        *cents_to_amounts("revenue"),
        "rank_in_category",
        "prev_rank",
        (col("prev_rank") - col("rank_in_category")).alias("places_gained"),
    )
