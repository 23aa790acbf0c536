"""Analyses of individual orders and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tillroll.functions.dates import month_key, format_month_number
from tillroll.functions.money import cents_to_amount, cents_to_amounts, sum_if
from tillroll.functions.ratios import ratio
from tillroll.operators.distribution import cumulative_counts, quantile
from tillroll.plans.customers import segmented_sales
from tillroll.plans.products import profit_cents, with_product
from tillroll.plans.sales import completed_lines, orders_with_totals, with_month
from tillroll.schema import CANCELLED, COMPLETED, PROCESSING, STATUSES
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Source, open_shop
from tillroll.sources.versions import new_version


def sales_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the table of completed order lines with their order's attributes, revenue and profit.

    The ``sales_lines`` table is partitioned by month and replaces the previous version in ``output``.
    Lines for unknown products are kept, with null category, cost and profit. Returns the written rows.
    """
    shop = open_shop(spark, source)
    lines = with_product(completed_lines(shop), shop, "left").select(
        "item_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        month_key("order_date").alias("month"),
        "shipping_country",
        "category",
        "quantity",
        cents_to_amount("revenue_cents").alias("revenue"),
        cents_to_amount(col("quantity") * col("cost_cents")).alias("line_cost"),
        cents_to_amount(profit_cents()).alias("profit"),
    )
    with new_version(spark, output, "sales lines") as version:
        # Rebalancing writes a low-volume month as one file and splits a skewed month across many tasks.
        return version.write(
            "sales_lines", lines.hint("rebalance", "month"), partition_by=("month",)
        )


def order_baskets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line count, units and value of each sale to a known customer, with shipping country and segment."""
    return segmented_sales(open_shop(spark, source)).select(
        "order_id",
        "country",
        "segment",
        "line_items",
        "total_units",
        cents_to_amount("revenue_cents").alias("order_value"),
    )


def order_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute status counts, completion rate, and cancelled and processing value per month and shipping country."""
    status = col("status")
    return (
        with_month(orders_with_totals(open_shop(spark, source)))
        .groupBy("month", col("shipping_country").alias("country"))
        .agg(
            *(count_if(status == label).alias(f"{label}_orders") for label in STATUSES),
            count_if(~status.isin(*STATUSES)).alias("other_orders"),
            cents_to_amount(sum_if(status == CANCELLED, "revenue_cents")).alias(
                "cancelled_value"
            ),
            cents_to_amount(sum_if(status == PROCESSING, "revenue_cents")).alias(
                "processing_value"
            ),
            ratio(count_if(status == COMPLETED), count("*")).alias("completion_rate"),
        )
        .withColumn("month", format_month_number("month"))
    )


def order_value_outliers(
    spark: SparkSession, source: Source, spreads: int = 3, min_orders: int = 5
) -> DataFrame:
    """Find the sales that are high-value outliers for their shipping country and segment.

    A sale is an outlier if it exceeds the group's exact upper quartile by more than ``spreads`` times the
    interquartile range (IQR). Groups with fewer than ``min_orders`` sales are excluded.
    """
    group_cols = ["country", "segment"]
    orders = materialize(
        segmented_sales(open_shop(spark, source)).select(
            "order_id", *group_cols, "revenue_cents"
        )
    )
    quartiles = materialize(
        cumulative_counts(orders, group_cols, "revenue_cents")
        .filter(col("total") >= min_orders)
        .groupBy(*group_cols)
        .agg(
            quantile("revenue_cents", 1, 4).alias("lower_quartile_cents"),
            quantile("revenue_cents", 3, 4).alias("upper_quartile_cents"),
        )
    )
    q1 = col("lower_quartile_cents")
    q3 = col("upper_quartile_cents")
    return (
        orders.join(quartiles, group_cols)
        .filter(col("revenue_cents") > q3 + spreads * (q3 - q1))
        .select(
            "order_id",
            *group_cols,
            cents_to_amount("revenue_cents").alias("order_value"),
            *cents_to_amounts("lower_quartile", "upper_quartile"),
        )
    )
