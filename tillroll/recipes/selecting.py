"""Filter and projection recipes. Predicates on stored columns are pushed down to the file scan unchanged."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillroll.functions.money import cents_to_amount, cents_to_amounts, line_cents
from tillroll.operators.joins import join_parent
from tillroll.plans.customers import with_segment
from tillroll.plans.products import catalogue
from tillroll.plans.sales import sales, with_returned, with_year
from tillroll.schema import CANCELLED, PROCESSING
from tillroll.sources.shop import Source, open_shop


def unit_margins(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's unit margin at list price. Selects, derives and renames columns."""
    return catalogue(open_shop(spark, source)).select(
        "product_id",
        "product_name",
        cents_to_amount("price_cents").alias("list_price"),
        cents_to_amount(col("price_cents") - col("cost_cents")).alias("unit_margin"),
    )


def lines_with_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return every order line with its value and a credit flag. Appends derived columns."""
    return open_shop(spark, source).order_items.withColumns(
        {"line_value": cents_to_amount(line_cents()), "is_credit": line_cents() < 0}
    )


def orders_in_status(
    spark: SparkSession, source: Source, status: str = PROCESSING
) -> DataFrame:
    """List orders with the given status. Filters on equality."""
    return open_shop(spark, source).orders.filter(col("status") == status)


def bulk_lines(
    spark: SparkSession, source: Source, min_quantity: int = 10
) -> DataFrame:
    """List order lines with at least ``min_quantity`` units. Filters on a comparison."""
    return open_shop(spark, source).order_items.filter(col("quantity") >= min_quantity)


def customers_in_countries(
    spark: SparkSession,
    source: Source,
    countries: Sequence[str] = ("UK", "Germany", "France"),
) -> DataFrame:
    """List customers in the given countries. Filters with ``isin``."""
    return open_shop(spark, source).customers.filter(col("country").isin(*countries))


def signups_between(
    spark: SparkSession,
    source: Source,
    first: date = date(2022, 1, 1),
    last: date = date(2022, 6, 30),
) -> DataFrame:
    """List customers who signed up between two dates. Filters on an inclusive range."""
    return open_shop(spark, source).customers.filter(
        col("signup_date").between(first, last)
    )


def cancellations_to_country(
    spark: SparkSession, source: Source, country: str = "US"
) -> DataFrame:
    """List cancelled orders for the given shipping country. Combines two predicates with AND."""
    orders = open_shop(spark, source).orders
    return orders.filter(
        (col("status") == CANCELLED) & (col("shipping_country") == country)
    )


def domestic_orders(spark: SparkSession, source: Source) -> DataFrame:
    """List orders that ship to the customer's home country. Compares two columns."""
    shop = open_shop(spark, source)
    return (
        join_parent(shop.orders, shop.customers, "customer_id")
        .filter(col("shipping_country") == col("country"))
        .select("order_id", "customer_id", "country")
    )


def pricing_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each product as free, below cost or covering cost. Uses the first matching ``when`` condition."""
    price = col("price")
    pricing = (
        when(price == 0, "free")
        .when(price < col("cost"), "below_cost")
        .otherwise("covers_cost")
    )
    return open_shop(spark, source).products.select(
        "product_id", pricing.alias("pricing")
    )


def returned_sales(spark: SparkSession, source: Source) -> DataFrame:
    """List returned sales that have an order date and a matching customer. Chains transforms, like SQL CTEs."""
    shop = open_shop(spark, source)
    return (
        sales(shop)
        .transform(with_year)
        .transform(with_returned, shop)
        .filter("returned")
        .transform(with_segment, shop)
        .select("order_id", "year", "segment", *cents_to_amounts("revenue"))
    )
