"""Product- and category-level sales datasets. Cost is always the product's current cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, explode

from tillroll.functions.money import to_cents
from tillroll.operators.joins import join_parent
from tillroll.plans.reuse import reusable
from tillroll.plans.sales import sold_lines, with_returned
from tillroll.schema import COMPLETED
from tillroll.sources.shop import Shop


def catalogue(shop: Shop) -> DataFrame:
    """Return products with ``product_name``, ``category``, ``price_cents`` and ``cost_cents``."""
    return shop.products.select(
        "product_id",
        col("name").alias("product_name"),
        "category",
        to_cents("price").alias("price_cents"),
        to_cents("cost").alias("cost_cents"),
    )


def with_product(df: DataFrame, shop: Shop, how: str = "inner") -> DataFrame:
    """Add the product's ``catalogue`` columns. Rows with no matching product are kept only if ``how`` is ``left``."""
    return join_parent(df, catalogue(shop), "product_id", how)


def with_category(df: DataFrame, shop: Shop) -> DataFrame:
    """Add the product's ``category``, dropping rows with no matching product."""
    return with_product(df, shop).select(*df.columns, "category")


def profit_cents(units: str = "quantity") -> Column:
    """Compute revenue minus the cost of ``units``. The rows must already be joined to the ``catalogue``."""
    return col("revenue_cents") - col(units) * col("cost_cents")


@reusable
def product_sales(shop: Shop) -> DataFrame:
    """Return sold catalogue products with ``line_count``, ``units_sold``, ``revenue_cents`` and ``profit_cents``.

    Lines are aggregated per product before the catalogue is joined, so best sellers do not skew the join.
    """
    totals = (
        sold_lines(shop)
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units_sold"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )
    return totals.join(catalogue(shop), "product_id").withColumn(
        "profit_cents", profit_cents("units_sold")
    )


def order_categories(orders: DataFrame, shop: Shop) -> DataFrame:
    """Return one row per order and distinct product category, ignoring lines with no matching product.

    The lines are aggregated into one set of categories per order, and the join reuses that shuffle.
    """
    labels = (
        with_category(shop.order_items, shop)
        .groupBy("order_id")
        .agg(collect_set("category").alias("category"))
    )
    return labels.join(orders, "order_id").withColumn("category", explode("category"))


def category_order_counts(shop: Shop) -> DataFrame:
    """Count the orders containing each category: ``completed_orders``, and ``returned_orders`` of any status."""
    orders = with_returned(shop.orders, shop).select(
        "order_id", "returned", (col("status") == COMPLETED).alias("completed")
    )
    return (
        order_categories(orders.filter(col("completed") | col("returned")), shop)
        .groupBy("category")
        .agg(
            count_if("completed").alias("completed_orders"),
            count_if("returned").alias("returned_orders"),
        )
    )
