"""Join recipes. No broadcast hints: all five tables grow, so Spark picks the join strategy from size statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.functions.dates import month_key
from tillroll.functions.money import cents_to_amount, cents_to_amounts
from tillroll.functions.ratios import percent_of
from tillroll.operators.groups import sum_columns, with_group_totals
from tillroll.plans.customers import with_segment
from tillroll.plans.products import with_category
from tillroll.plans.sales import (
    completed_orders,
    filter_dated,
    join_order_lines,
    returned_orders,
    sales,
    with_year,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Source, open_shop


def lines_with_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines with the date and status of their matching order. Uses a one-to-many inner join."""
    shop = open_shop(spark, source)
    lines = join_order_lines(shop.orders, shop)
    return lines.select(
        "item_id",
        "order_id",
        "order_date",
        "status",
        cents_to_amount("revenue_cents").alias("line_value"),
    )


def category_value_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Sum ordered value per category and order status. Joins order lines to both parent tables."""
    shop = open_shop(spark, source)
    return (
        with_category(join_order_lines(shop.orders, shop), shop)
        .groupBy("category", "status")
        .agg(
            count("*").alias("line_count"),
            cents_to_amount(F.sum("revenue_cents")).alias("ordered_value"),
        )
    )


def returned_value_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the value of returned orders per segment and category. Joins all five tables."""
    shop = open_shop(spark, source)
    returned = with_segment(returned_orders(shop), shop)
    return (
        with_category(join_order_lines(returned, shop), shop)
        .groupBy("segment", "category")
        .agg(cents_to_amount(F.sum("revenue_cents")).alias("returned_value"))
    )


def customers_and_orders_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Count each home country's customers and the orders shipped there. Left joins two aggregates."""
    shop = open_shop(spark, source)
    customer_counts = shop.customers.groupBy("country").agg(
        count("*").alias("customers")
    )
    order_counts = shop.orders.groupBy(col("shipping_country").alias("country")).agg(
        count("*").alias("orders")
    )
    return customer_counts.join(order_counts, "country", "left")


def orders_with_cohort(spark: SparkSession, source: Source) -> DataFrame:
    """Tag each completed order with its customer's first purchase month. Adds a per-key aggregate to each row."""
    orders = filter_dated(completed_orders(open_shop(spark, source))).select(
        "order_id", "customer_id", "order_date"
    )
    enriched_orders = with_group_totals(
        orders, ["customer_id"], first_order=F.min("order_date")
    )
    return enriched_orders.select(
        *orders.columns, month_key("first_order").alias("cohort_month")
    )


def country_revenue_index(
    spark: SparkSession, source: Source, base_year: int = 2021
) -> DataFrame:
    """Compute a yearly revenue index per shipping country (base year = 100). Uses a self-join."""
    yearly_revenue = materialize(
        with_year(sales(open_shop(spark, source)))
        .groupBy(col("shipping_country").alias("country"), "year")
        .agg(*sum_columns("revenue_cents"))
    )
    baseline = yearly_revenue.filter(col("year") == base_year).select(
        "country", col("revenue_cents").alias("base_cents")
    )
    return yearly_revenue.join(baseline, "country").select(
        "country",
        "year",
        *cents_to_amounts("revenue"),
        percent_of("revenue_cents", "base_cents").alias("revenue_index")
    )
