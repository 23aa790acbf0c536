"""Pricing analyses that compare prices paid with catalogue prices and costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    log,
    var_pop,
    when,
)

from tillroll.functions.dates import in_years, format_month_number
from tillroll.functions.money import cents_to_amount, sum_if, to_cents
from tillroll.functions.ratios import ratio, rounded_quotient, to_wide_decimal
from tillroll.plans.products import with_category, with_product
from tillroll.plans.sales import completed_lines, with_month
from tillroll.sources.shop import Source, open_shop

# Log price ratios with a range below this tolerance are treated as constant, so the slope is undefined.
_MIN_PRICE_SPAN = 1e-9


def price_realization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute price realization and counts of discounted and below-cost lines per category and month.

    ``realization`` is the value paid divided by the value at catalogue prices. Only positive quantities are included.
    """
    shop = open_shop(spark, source)
    paid_cents = F.sum("revenue_cents")
    catalogue_cents = F.sum(col("quantity") * col("price_cents"))
    return (
        with_product(with_month(completed_lines(shop)), shop)
        .filter(col("quantity") > 0)
        .groupBy("category", "month")
        .agg(
            count("*").alias("line_count"),
            count_if(to_cents("unit_price") < col("price_cents")).alias(
                "discounted_lines"
            ),
            count_if(to_cents("unit_price") < col("cost_cents")).alias(
                "below_cost_lines"
            ),
            cents_to_amount(paid_cents).alias("paid_value"),
            cents_to_amount(catalogue_cents).alias("catalogue_value"),
            ratio(paid_cents, catalogue_cents).alias("realization"),
        )
        .withColumn("month", format_month_number("month"))
    )


def price_volume_bridge(
    spark: SparkSession, source: Source, base_year: int = 2022, next_year: int = 2023
) -> DataFrame:
    """Decompose each category's revenue change between two years into volume, price and assortment effects.

    For a product with positive units in both years, the volume effect is its change in units times its mean
    base-year price, and the price effect is the remainder. The change for any other product is attributed to
    assortment. The three effects sum to the category's change, to the cent.
    """
    shop = open_shop(spark, source)
    in_base_year = in_years("order_date", base_year)
    in_next_year = in_years("order_date", next_year)
    products = (
        completed_lines(shop)
        .filter(in_base_year | in_next_year)
        .groupBy("product_id")
        .agg(
            sum_if(in_base_year, "revenue_cents").alias("base_cents"),
            sum_if(in_next_year, "revenue_cents").alias("next_cents"),
            sum_if(in_base_year, "quantity").alias("base_units"),
            sum_if(in_next_year, "quantity").alias("next_units"),
        )
    )
    sold_in_both_years = (col("base_units") > 0) & (col("next_units") > 0)
    revenue_change = col("next_cents") - col("base_cents")
    volume_effect = rounded_quotient(
        (col("next_units") - col("base_units")) * to_wide_decimal("base_cents"),
        "base_units",
    )
    return (
        with_category(products, shop)
        .groupBy("category")
        .agg(
            cents_to_amount(F.sum("base_cents")).alias(f"rev_{base_year}"),
            cents_to_amount(F.sum("next_cents")).alias(f"rev_{next_year}"),
            cents_to_amount(sum_if(sold_in_both_years, volume_effect)).alias(
                "volume_effect"
            ),
            cents_to_amount(
                sum_if(sold_in_both_years, revenue_change - volume_effect)
            ).alias("price_effect"),
            cents_to_amount(sum_if(~sold_in_both_years, revenue_change)).alias(
                "assortment_effect"
            ),
        )
    )


def price_elasticity(
    spark: SparkSession, source: Source, min_lines: int = 30
) -> DataFrame:
    """Estimate the price elasticity of demand per category, from discounts on the catalogue price.

    Fits ``ln(quantity) = intercept + elasticity * ln(price paid / catalogue price)`` by least squares over
    the completed lines where quantity and both prices are positive. A category with a constant price ratio gets nulls.
    """
    shop = open_shop(spark, source)
    lines = (
        with_product(completed_lines(shop), shop)
        .filter(
            (col("quantity") > 0) & (col("unit_price") > 0) & (col("price_cents") > 0)
        )
        .select(
            "category",
            log(ratio(to_cents("unit_price"), "price_cents")).alias("x"),
            log("quantity").alias("y"),
        )
    )
    prices_vary = F.max("x") - F.min("x") >= _MIN_PRICE_SPAN
    quantities_vary = F.max("y") > F.min("y")
    slope = ratio(covar_pop("x", "y"), var_pop("x"))
    r_squared = ratio(slope * covar_pop("x", "y"), var_pop("y"))
    return (
        lines.groupBy("category")
        .agg(
            count("*").alias("line_count"),
            when(prices_vary, slope).alias("elasticity"),
            when(prices_vary, avg("y") - slope * avg("x")).alias("intercept"),
            when(prices_vary & quantities_vary, r_squared).alias("r_squared"),
        )
        .filter(col("line_count") >= min_lines)
    )
