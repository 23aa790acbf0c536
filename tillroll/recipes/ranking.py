"""Window function, sorting and top-N recipes.

A plain ``Window`` is fine when the row count is bounded by the calendar or a fixed set of labels. Unbounded data,
such as orders, customers and products, needs ``sliced_window`` or a per-group limit.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, trunc

from tillroll.functions.money import cents_to_amount, cents_to_amounts
from tillroll.functions.ratios import percent_of, ratio
from tillroll.operators.groups import sum_columns, top_per_group
from tillroll.operators.windows import (
    DenseRank,
    GroupSize,
    Rank,
    RowNumber,
    ntile,
    sliced_window,
    running_frame,
)
from tillroll.plans.customers import buyers
from tillroll.plans.products import product_sales
from tillroll.plans.sales import filter_dated, sales
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Source, open_shop


def product_unit_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all products with sales by units sold. Ties share a rank and leave a gap."""
    products = product_sales(open_shop(spark, source)).select(
        "product_id", "units_sold"
    )
    return sliced_window(
        products,
        order_by=["units_sold"],
        descending=True,
        tie_break=["product_id"],
        units_rank=Rank(),
    )


def category_price_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by ascending price within each category. Uses a dense rank, which leaves no gaps."""
    products = open_shop(spark, source).products.select(
        "product_id", "category", "price"
    )
    return sliced_window(
        products,
        partition_by=["category"],
        order_by=["price"],
        tie_break=["product_id"],
        price_level=DenseRank(),
    )


def signup_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Number customers in signup order. Uses a global row number."""
    customers = (
        open_shop(spark, source).customers.select("customer_id", "signup_date").dropna()
    )
    return sliced_window(
        customers, order_by=["signup_date", "customer_id"], signup_number=RowNumber()
    )


def order_value_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each sale to an order value decile. Uses an exact global ``ntile``."""
    orders = sales(open_shop(spark, source)).select("order_id", "revenue_cents")
    ranked = sliced_window(
        orders,
        order_by=["revenue_cents", "order_id"],
        position=RowNumber(),
        size=GroupSize(),
    )
    return ranked.select(
        "order_id",
        cents_to_amount("revenue_cents").alias("order_value"),
        ntile("position", "size", 10).alias("decile"),
    )


def weekly_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return order counts for each week (starting Monday) and the previous week with orders. Uses ``lag``."""
    orders = filter_dated(open_shop(spark, source).orders)
    weekly_counts = orders.groupBy(trunc("order_date", "week").alias("week")).agg(
        F.count("*").alias("orders")
    )
    return weekly_counts.withColumn(
        "orders_before", lag("orders").over(Window.orderBy("week"))
    )


def revenue_to_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily and cumulative revenue for each day with sales. Uses a running total."""
    daily_revenue = (
        filter_dated(sales(open_shop(spark, source)))
        .groupBy("order_date")
        .agg(*sum_columns("revenue_cents"))
    )
    running_total = F.sum("revenue_cents").over(
        running_frame(Window.orderBy("order_date"))
    )
    return daily_revenue.select(
        "order_date",
        *cents_to_amounts("revenue"),
        cents_to_amount(running_total).alias("revenue_to_date")
    )


def product_revenue_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's share of total revenue. Uses a scalar subquery instead of an unpartitioned window."""
    products = materialize(
        product_sales(open_shop(spark, source)).select("product_id", "revenue_cents")
    )
    share = ratio("revenue_cents", products.select(F.sum("revenue_cents")).scalar())
    return products.select(
        "product_id", *cents_to_amounts("revenue"), share.alias("revenue_share")
    )


def segment_shares_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return each segment's share of revenue per home country. Applies a window to an aggregate."""
    totals = (
        buyers(open_shop(spark, source))
        .groupBy("country", "segment")
        .agg(*sum_columns("revenue_cents"))
    )
    totals = totals.withColumn(
        "country_cents", F.sum("revenue_cents").over(Window.partitionBy("country"))
    )
    return totals.select(
        "country",
        "segment",
        *cents_to_amounts("revenue"),
        percent_of("revenue_cents", "country_cents").alias("pct_of_country")
    )


def price_list(spark: SparkSession, source: Source) -> DataFrame:
    """List products by category and ascending price. Sorts on multiple keys."""
    products = open_shop(spark, source).products
    return products.select("category", "price", "product_id", "name").orderBy(
        "category", "price", "product_id"
    )


def products_by_profit(spark: SparkSession, source: Source) -> DataFrame:
    """List products with sales, most profitable first. Sorts by a measure in descending order."""
    products = product_sales(open_shop(spark, source)).select(
        "product_id", "category", *cents_to_amounts("profit")
    )
    return products.orderBy(desc("profit"), "product_id")


def largest_sales(spark: SparkSession, source: Source, count: int = 20) -> DataFrame:
    """List the top sales by value. Sorting with a limit keeps only ``count`` rows in each task."""
    top_sales = (
        sales(open_shop(spark, source))
        .orderBy(desc("revenue_cents"), "order_id")
        .limit(count)
    )
    return top_sales.select(
        "order_id",
        "customer_id",
        "order_date",
        cents_to_amount("revenue_cents").alias("order_value"),
    )


def key_accounts_by_country(
    spark: SparkSession, source: Source, places: int = 3
) -> DataFrame:
    """List the top customers by revenue in each home country, including ties. Selects the top N per group."""
    top_buyers = top_per_group(
        buyers(open_shop(spark, source)),
        ["country"],
        "revenue_cents",
        places,
        rank="place",
    )
    return top_buyers.select(
        "country", "place", "customer_id", *cents_to_amounts("revenue")
    )
