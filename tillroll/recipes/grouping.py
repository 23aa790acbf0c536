"""Aggregation recipes. Spark partially aggregates each of these before the shuffle, so skewed keys are not a problem."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from tillroll.functions.dates import in_years, month_key
from tillroll.functions.money import cents_to_amount, sum_if
from tillroll.functions.ratios import mean_amount
from tillroll.operators.joins import join_parent
from tillroll.plans.products import with_category
from tillroll.plans.sales import (
    completed_lines,
    completed_orders,
    sales,
    orders_with_totals,
)
from tillroll.sources.shop import Source, open_shop


def customer_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers per home country and segment. Groups by multiple columns."""
    return (
        open_shop(spark, source)
        .customers.groupBy("country", "segment")
        .agg(count("*").alias("customers"))
    )


def monthly_signups(spark: SparkSession, source: Source) -> DataFrame:
    """Count signups per month, with missing dates in a null group. Groups by an expression."""
    customers = open_shop(spark, source).customers
    return customers.groupBy(month_key("signup_date").alias("month")).agg(
        count("*").alias("signups")
    )


def value_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return total units and order value per status. Aggregates with ``sum``."""
    return (
        orders_with_totals(open_shop(spark, source))
        .groupBy("status")
        .agg(
            F.sum("total_units").alias("units"),
            cents_to_amount(F.sum("revenue_cents")).alias("ordered_value"),
        )
    )


def return_reason_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count returns per reason. Aggregates with ``count(*)``."""
    return (
        open_shop(spark, source)
        .returns.groupBy("reason")
        .agg(count("*").alias("return_count"))
    )


def order_date_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count all orders and dated orders per status; monthly reports include only the latter. Counts non-null values."""
    orders = open_shop(spark, source).orders
    return orders.groupBy("status").agg(
        count("*").alias("orders"), count("order_date").alias("dated_orders")
    )


def buyers_per_country(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers with a completed order per shipping country. Uses an exact distinct count."""
    return (
        completed_orders(open_shop(spark, source))
        .groupBy(col("shipping_country").alias("country"))
        .agg(count_distinct("customer_id").alias("buyers"))
    )


def average_sale_per_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average line count and value of a sale per shipping country. Rounds the average amount exactly."""
    return (
        sales(open_shop(spark, source))
        .groupBy(col("shipping_country").alias("country"))
        .agg(
            avg("line_items").alias("avg_line_items"),
            mean_amount(F.sum("revenue_cents"), count("*")).alias("avg_order_value"),
        )
    )


def product_first_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first sale date and lowest price paid for each product ID with sales. Aggregates with ``min``."""
    return (
        completed_lines(open_shop(spark, source))
        .groupBy("product_id")
        .agg(
            F.min("order_date").alias("first_sold"),
            F.min("unit_price").alias("lowest_price"),
        )
    )


def customer_sale_maximums(spark: SparkSession, source: Source) -> DataFrame:
    """Return the largest sale value and latest sale date per customer ID. Aggregates with ``max``."""
    return (
        sales(open_shop(spark, source))
        .groupBy("customer_id")
        .agg(
            cents_to_amount(F.max("revenue_cents")).alias("largest_order"),
            F.max("order_date").alias("last_order"),
        )
    )


def frequent_returners(
    spark: SparkSession, source: Source, min_returns: int = 3
) -> DataFrame:
    """List customer IDs with at least ``min_returns`` returns. Filters on an aggregate, like SQL ``HAVING``."""
    shop = open_shop(spark, source)
    return (
        join_parent(shop.returns, shop.orders, "order_id")
        .groupBy("customer_id")
        .agg(count("*").alias("return_count"))
        .filter(col("return_count") >= min_returns)
    )


def category_revenue_by_year(
    spark: SparkSession, source: Source, years: Sequence[int] = (2021, 2022, 2023)
) -> DataFrame:
    """Return revenue per category with one column per year. Pivots with conditional sums to avoid nulls."""
    shop = open_shop(spark, source)
    year_aggs = [
        cents_to_amount(sum_if(in_years("order_date", year), "revenue_cents")).alias(
            f"rev_{year}"
        )
        for year in years
    ]
    lines = completed_lines(shop).filter(in_years("order_date", *years))
    return with_category(lines, shop).groupBy("category").agg(*year_aggs)


def order_count_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count customer IDs by their number of completed orders. Uses a two-level aggregation."""
    return (
        completed_orders(open_shop(spark, source))
        .groupBy("customer_id")
        .agg(count("*").alias("completed_orders"))
        .groupBy("completed_orders")
        .agg(count("*").alias("customers"))
    )
