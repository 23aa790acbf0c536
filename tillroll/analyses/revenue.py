"""Revenue analyses by time period and country."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    explode,
    lag,
    lit,
    posexplode,
    unix_date,
    year,
)

from tillroll.functions.dates import in_years, format_month_number
from tillroll.functions.money import cents_to_amount, cents_to_amounts
from tillroll.functions.ratios import ratio
from tillroll.operators.groups import repartition_by_key, sum_columns
from tillroll.operators.series import fill_gaps
from tillroll.operators.windows import running_frame
from tillroll.plans.products import profit_cents, with_product
from tillroll.plans.sales import (
    completed_orders,
    filter_dated,
    monthly_totals,
    sales,
    lines_with_revenue,
    with_year,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Source, open_shop

_CUBE_LINES_PER_TASK = 250_000


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count and revenue for each calendar month with sales."""
    return monthly_totals(open_shop(spark, source)).select(
        format_month_number("month").alias("month"),
        "order_count",
        *cents_to_amounts("revenue"),
    )


def country_year_revenue(
    spark: SparkSession, source: Source, years: Sequence[int] = (2022, 2023)
) -> DataFrame:
    """Return revenue by shipping country for each of the given years."""
    return (
        with_year(
            sales(open_shop(spark, source)).filter(in_years("order_date", *years))
        )
        .groupBy(col("shipping_country").alias("country"), "year")
        .agg(cents_to_amount(F.sum("revenue_cents")).alias("revenue"))
    )


def daily_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled daily revenue per shipping country, with rolling and year-to-date sums.

    All countries cover the same date range. The prior-year value uses a 364-day lag so that weekdays align.
    """
    daily_revenue = materialize(
        filter_dated(sales(open_shop(spark, source)))
        .groupBy(
            col("shipping_country").alias("country"),
            unix_date("order_date").alias("step"),
        )
        .agg(*sum_columns("revenue_cents"))
    )
    # The windows process one row per country and day, regardless of sales volume.
    first_day, last_day = (
        daily_revenue.select(agg_func("step")).scalar() for agg_func in (F.min, F.max)
    )
    series = fill_gaps(daily_revenue, "step", ["country"], first_day, last_day)
    day = date_from_unix_date("step")
    country_window = Window.partitionBy("country").orderBy("step")
    ytd_window = running_frame(Window.partitionBy("country", year(day)).orderBy("step"))

    def rolling_revenue(days: int) -> Column:
        return cents_to_amount(
            F.sum("revenue_cents").over(country_window.rowsBetween(1 - days, 0))
        ).alias(f"revenue_{days}d")

    return series.select(
        "country",
        day.alias("day"),
        *cents_to_amounts("revenue"),
        rolling_revenue(7),
        rolling_revenue(28),
        cents_to_amount(F.sum("revenue_cents").over(ytd_window)).alias("revenue_ytd"),
        cents_to_amount(lag("revenue_cents", 364).over(country_window)).alias(
            "revenue_year_before"
        ),
    )


def cross_border_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue flows from customer country to shipping country."""
    shop = open_shop(spark, source)
    flows = (
        sales(shop)
        .groupBy("customer_id", "shipping_country")
        .agg(count("*").alias("order_count"), *sum_columns("revenue_cents"))
        .join(shop.customers, "customer_id")
        .groupBy(col("country").alias("customer_country"), "shipping_country")
        .agg(
            count("*").alias("buyer_count"),
            *sum_columns("order_count", "revenue_cents"),
        )
    )
    origin_cents = F.sum("revenue_cents").over(Window.partitionBy("customer_country"))
    return flows.select(
        "customer_country",
        "shipping_country",
        (col("customer_country") != col("shipping_country")).alias("cross_border"),
        "order_count",
        "buyer_count",
        *cents_to_amounts("revenue"),
        ratio("revenue_cents", origin_cents).alias("origin_share"),
    )


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue, profit, orders and buyers by year, shipping country, segment and category, with subtotals.

    A null dimension marks a subtotal. Orders and buyers are exact distinct counts. A plain cube would expand every
    line 48 times to compute them, so each subtotal is instead computed at a grain that needs no distinct count:
    categories within an order, years and countries within a customer, and segments last. The stages that explode
    rows scale their partition count with the number of lines, keeping the data per task constant.
    """
    shop = open_shop(spark, source)
    money_columns = ["revenue_cents", "profit_cents"]
    num_partitions = shop.order_items.count() / _CUBE_LINES_PER_TASK
    lines = with_product(lines_with_revenue(shop), shop).withColumn(
        "profit_cents", profit_cents()
    )
    order_partials = (
        repartition_by_key(lines, num_partitions, "item_id")
        .groupBy("order_id", "category")
        .agg(*sum_columns(*money_columns))
    )
    per_order = (
        repartition_by_key(order_partials, num_partitions, "order_id")
        .select(
            "order_id",
            posexplode(array("category", lit(None))).alias("level", "category"),
            *money_columns,
        )
        .groupBy("order_id", "level", "category")
        .agg(*sum_columns(*money_columns))
        .join(with_year(completed_orders(shop)), "order_id")
        .withColumnRenamed("shipping_country", "country")
    )
    customer_partials = per_order.groupBy(
        "customer_id", "year", "country", "category"
    ).agg(count("*").alias("order_count"), *sum_columns(*money_columns))
    # Each customer now has at most one row per year, country and category, so their rows fit in one task.
    per_customer = (
        repartition_by_key(customer_partials, num_partitions, "customer_id")
        .join(shop.customers.select("customer_id", "segment"), "customer_id")
        .withColumn("year", explode(array("year", lit(None))))
        .withColumn("country", explode(array("country", lit(None))))
        .groupBy("customer_id", "segment", "year", "country", "category")
        .agg(*sum_columns("order_count", *money_columns))
    )
    dimensions = ["year", "country", "segment", "category"]
    cube_cells = per_customer.groupBy(*dimensions).agg(
        count("*").alias("buyer_count"), *sum_columns("order_count", *money_columns)
    )
    return (
        cube_cells.groupingSets(
            [dimensions, ["year", "country", "category"]], *dimensions
        )
        .agg(*sum_columns("order_count", "buyer_count", *money_columns))
        .select(
            *dimensions,
            *cents_to_amounts("revenue", "profit"),
            "order_count",
            "buyer_count",
        )
    )
