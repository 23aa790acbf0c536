"""Usage examples for the date, money, ratio and text expressions in ``tillroll.functions``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    when,
)

from tillroll.functions.dates import iso_date, month_key, shift_date, year_key
from tillroll.functions.money import cents_to_amount, cents_to_amounts
from tillroll.functions.ratios import (
    mean_amount,
    percent_change,
    percent_of,
    ratio,
    rounded_ratio,
)
from tillroll.functions.text import format_label
from tillroll.operators.groups import sum_columns
from tillroll.plans.products import catalogue, product_sales, profit_cents, with_product
from tillroll.plans.sales import completed_lines, completed_orders, sales, with_year
from tillroll.schema import CANCELLED, ORDERS, RETURN_PERIOD_DAYS
from tillroll.sources.shop import Source, open_shop


def monthly_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Count the returns by month of return date. Demonstrates formatting a date as a ``YYYY-MM`` key."""
    returns = open_shop(spark, source).returns
    return returns.groupBy(month_key("return_date").alias("month")).agg(
        count("*").alias("return_count")
    )


def yearly_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orders per year and status. Demonstrates formatting a date as a ``YYYY`` key."""
    orders = open_shop(spark, source).orders
    return orders.groupBy(year_key("order_date").alias("year"), "status").agg(
        count("*").alias("orders")
    )


def loss_making_lines(spark: SparkSession, source: Source) -> DataFrame:
    """List the completed order lines whose cost exceeds their revenue. Demonstrates exact money arithmetic."""
    shop = open_shop(spark, source)
    lines = with_product(completed_lines(shop), shop)
    return lines.filter(profit_cents() < 0).select(
        "item_id",
        "product_id",
        *cents_to_amounts("revenue"),
        cents_to_amount(col("quantity") * col("cost_cents")).alias("line_cost"),
        cents_to_amount(profit_cents()).alias("profit"),
    )


def average_prices_paid(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's mean price paid and units per line. Demonstrates rounding half away from zero."""
    return product_sales(open_shop(spark, source)).select(
        "product_id",
        mean_amount("revenue_cents", "units_sold").alias("avg_price_paid"),
        rounded_ratio("units_sold", "line_count", digits=1).alias("avg_units"),
    )


def cancellation_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the order cancellation rate per shipping country. Demonstrates a percentage of a total."""
    cancelled_count = count_if(col("status") == CANCELLED)
    grouped = open_shop(spark, source).orders.groupBy(
        col("shipping_country").alias("country")
    )
    return grouped.agg(
        count("*").alias("orders"),
        percent_of(cancelled_count, count("*")).alias("cancelled_pct"),
    )


def yearly_revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly revenue and its growth over the previous year with sales. Demonstrates percentage change."""
    yearly_df = (
        with_year(sales(open_shop(spark, source)))
        .groupBy("year")
        .agg(*sum_columns("revenue_cents"))
    )
    yearly_df = yearly_df.withColumn(
        "earlier_cents", lag("revenue_cents").over(Window.orderBy("year"))
    )
    growth = percent_change("revenue_cents", "earlier_cents")
    return yearly_df.select(
        "year", *cents_to_amounts("revenue"), growth.alias("growth_pct")
    )


def returns_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Count the returns for each completed order. Demonstrates filling nulls with a default after an outer join."""
    shop = open_shop(spark, source)
    return_counts = completed_orders(shop).join(
        shop.returns.groupBy("order_id").count(), "order_id", "left"
    )
    return return_counts.select(
        "order_id", coalesce("count", lit(0)).alias("return_count")
    )


def cost_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's cost-to-price ratio. Demonstrates safe division: a zero price yields null."""
    products = catalogue(open_shop(spark, source))
    return products.select(
        "product_id", ratio("cost_cents", "price_cents").alias("cost_ratio")
    )


def delivered_order_days(spark: SparkSession, source: Source) -> DataFrame:
    """Count staged order changes per order date, grouping invalid dates under null. Demonstrates strict ISO parsing."""
    staged = open_shop(spark, source).staged(ORDERS)
    return staged.groupBy(iso_date("order_date").alias("day")).agg(
        count_distinct("change_id").alias("changes")
    )


def return_deadlines(
    spark: SparkSession, source: Source, books_close: date = date(2023, 12, 31)
) -> DataFrame:
    """Compute each completed order's return deadline, capped at ``books_close``. Demonstrates capped date addition.

    Orders placed after ``books_close`` get a null deadline.
    """
    deadline = when(
        col("order_date") <= books_close,
        shift_date("order_date", RETURN_PERIOD_DAYS, cap=books_close),
    )
    return completed_orders(open_shop(spark, source)).select(
        "order_id", "order_date", deadline.alias("return_by")
    )


def masked_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Mask customer names and emails with placeholders. Demonstrates formatting labels from a key."""
    return open_shop(spark, source).customers.withColumns(
        {
            "name": format_label("Customer %d", "customer_id"),
            "email": format_label("customer%d@shop.example", "customer_id"),
        }
    )
