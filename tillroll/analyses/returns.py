"""Order return analyses. A return covers its whole order, and an order may be returned more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from tillroll.functions.dates import format_month_number
from tillroll.functions.money import cents_to_amount, sum_if
from tillroll.functions.ratios import ratio
from tillroll.operators.groups import sum_columns, with_group_totals
from tillroll.operators.joins import join_parent
from tillroll.operators.windows import GroupSum, Rank, sliced_window
from tillroll.plans.products import order_categories, with_category
from tillroll.plans.sales import (
    completed_orders,
    join_order_lines,
    returned_orders,
    with_month,
    with_returned,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, Source, open_shop


def category_completed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Count the completed orders that contain each category."""
    shop = open_shop(spark, source)
    return _count_orders_by_category(
        order_categories(completed_orders(shop), shop), "completed_orders"
    )


def category_returned_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Count the returned orders, of any status, that contain each category."""
    shop = open_shop(spark, source)
    return _count_orders_by_category(
        _get_returned_order_categories(
            join_order_lines(returned_orders(shop), shop), shop
        ),
        "returned_orders",
    )


def _get_returned_order_categories(returned_lines: DataFrame, shop: Shop) -> DataFrame:
    """Like ``order_categories``, but takes lines filtered before the catalogue join, as few orders are returned."""
    return with_category(returned_lines, shop).select("order_id", "category").distinct()


def _count_orders_by_category(orders: DataFrame, count_col: str) -> DataFrame:
    return orders.groupBy("category").agg(count("*").alias(count_col))


def net_revenue_after_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue net of returned orders, per category and order month."""
    shop = open_shop(spark, source)
    product_months = (
        join_order_lines(with_returned(with_month(completed_orders(shop)), shop), shop)
        .groupBy("product_id", "month")
        .agg(
            *sum_columns("revenue_cents"),
            sum_if(col("returned"), "revenue_cents").alias("returned_cents"),
        )
    )
    gross_cents = F.sum("revenue_cents")
    returned_cents = F.sum("returned_cents")
    return (
        with_category(product_months, shop)
        .groupBy("month", "category")
        .agg(
            cents_to_amount(gross_cents).alias("gross_revenue"),
            cents_to_amount(returned_cents).alias("returned_revenue"),
            cents_to_amount(gross_cents - returned_cents).alias("net_revenue"),
            ratio(returned_cents, gross_cents).alias("returned_share"),
        )
        .withColumn("month", format_month_number("month"))
    )


def return_reasons_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Compute return counts and order-to-return delays per category and reason.

    Each return is counted once per category in its order. Returns that are undated, or dated before their
    order, are included in the reason counts but excluded from the delay metrics.
    """
    shop = open_shop(spark, source)
    days_to_return = datediff("return_date", "order_date")
    returns = (
        shop.returns.groupBy("order_id", "reason", "return_date")
        .agg(count("*").alias("return_count"))
        .transform(join_parent, shop.orders, "order_id")
        .withColumn("delay", when(days_to_return >= 0, days_to_return))
    )
    returned_lines = join_order_lines(shop.returns.select("order_id").distinct(), shop)
    total_delay = F.sum(col("delay") * col("return_count"))
    reason_metrics = materialize(
        returns.join(_get_returned_order_categories(returned_lines, shop), "order_id")
        .groupBy("category", "reason")
        .agg(
            *sum_columns("return_count"),
            ratio(total_delay, sum_if(col("delay").isNotNull(), "return_count")).alias(
                "avg_delay_days"
            ),
            F.max("delay").cast("long").alias("max_delay_days"),
        )
    )
    # Reasons may be free text, so their cardinality per category is unbounded.
    return with_group_totals(
        reason_metrics, ["category"], category_count=F.sum("return_count")
    ).select(
        "category",
        "reason",
        "return_count",
        ratio("return_count", "category_count").alias("reason_share"),
        "avg_delay_days",
        "max_delay_days",
    )


def product_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products within each category by return rate on completed orders, with the category rate as a baseline."""
    shop = open_shop(spark, source)
    products = (
        join_order_lines(with_returned(completed_orders(shop), shop), shop)
        .select("product_id", "order_id", "returned")
        .distinct()
        .groupBy("product_id")
        .agg(
            count("*").alias("completed_orders"),
            count_if("returned").alias("returned_orders"),
        )
        .withColumn("return_rate", ratio("returned_orders", "completed_orders"))
    )
    ranked = sliced_window(
        with_category(products, shop),
        partition_by=["category"],
        order_by=["return_rate"],
        descending=True,
        tie_break=["product_id"],
        rate_rank=Rank(),
        category_completed=GroupSum("completed_orders"),
        category_returned=GroupSum("returned_orders"),
    )
    return ranked.select(
        "product_id",
        "category",
        "completed_orders",
        "returned_orders",
        "return_rate",
        ratio("category_returned", "category_completed").alias("category_rate"),
        "rate_rank",
    )
