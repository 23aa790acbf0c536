"""Customer-level sales datasets.

Orders are aggregated per customer before customer attributes are joined, so that an account with a large
share of all orders does not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when

from tillroll.operators.joins import join_parent
from tillroll.operators.windows import GroupSize, RowNumber, sliced_window
from tillroll.plans.reuse import reusable
from tillroll.plans.sales import completed_orders, filter_dated, sales, with_month
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop


def totals_per_customer(sales_df: DataFrame) -> DataFrame:
    """Compute ``total_orders``, ``revenue_cents``, ``first_order`` and ``last_order`` per customer id."""
    return sales_df.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        F.sum("revenue_cents").alias("revenue_cents"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def with_segment(rows: DataFrame, shop: Shop, how: str = "inner") -> DataFrame:
    """Add the customer's ``segment``. Rows with no matching customer are kept only if ``how`` is ``left``."""
    return join_parent(
        rows, shop.customers.select("customer_id", "segment"), "customer_id", how
    )


@reusable
def buyers(shop: Shop) -> DataFrame:
    """Return lifetime totals, ``segment`` and home ``country`` for each known customer with a sale."""
    attributes = shop.customers.select("customer_id", "segment", "country")
    return totals_per_customer(sales(shop)).join(attributes, "customer_id")


def buyer_type(order_count: str = "total_orders") -> Column:
    """Classify a buyer as ``one-time`` for exactly one sale, otherwise ``repeat``."""
    return (
        when(col(order_count) == 1, "one-time").otherwise("repeat").alias("buyer_type")
    )


def with_revenue_position(
    customers: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add each customer's ``position`` by ascending revenue, with ties broken by id, and the ``customer_count``."""
    return sliced_window(
        customers,
        partition_by=partition_by,
        order_by=["revenue_cents", "customer_id"],
        position=RowNumber(),
        customer_count=GroupSize(),
    )


def segmented_sales(shop: Shop) -> DataFrame:
    """Return sales to known customers, with the shipping country as ``country`` and the customer's ``segment``."""
    return with_segment(sales(shop), shop).withColumnRenamed(
        "shipping_country", "country"
    )


def active_days(shop: Shop) -> DataFrame:
    """Count completed ``orders``, with or without lines, per customer id and ``order_date``."""
    return (
        filter_dated(completed_orders(shop))
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("orders"))
    )


def active_months(shop: Shop) -> DataFrame:
    """Return the distinct months in which each customer id has a completed order, with or without lines."""
    return with_month(completed_orders(shop)).select("customer_id", "month").distinct()


def with_cohort(customer_months: DataFrame) -> DataFrame:
    """Add each customer's first month as ``cohort``. One row per month keeps the window partitions small."""
    return customer_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )


def rfm_metrics(shop: Shop) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary_cents`` for each known customer with a dated sale.

    Recency is relative to the latest of all these sales. The per-customer totals are materialized eagerly.
    """
    totals = totals_per_customer(filter_dated(sales(shop))).join(
        shop.customers, "customer_id", "left_semi"
    )
    totals = materialize(totals.drop("first_order"))
    latest_sale_date = totals.select(F.max("last_order")).scalar()
    return totals.select(
        "customer_id",
        datediff(latest_sale_date, "last_order").cast("long").alias("recency_days"),
        col("total_orders").alias("frequency"),
        col("revenue_cents").alias("monetary_cents"),
    )
