"""Revenue growth reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillroll.functions.dates import in_years, format_month_number
from tillroll.functions.money import cents_to_amount, sum_if
from tillroll.functions.ratios import percent_change
from tillroll.plans.sales import monthly_totals, sales, with_monthly_growth
from tillroll.sources.shop import Source, open_shop


def monthly_revenue_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue and month-over-month growth.

    Months without sales have no row, so growth is relative to the most recent earlier month with sales.
    """
    monthly_sales = monthly_totals(open_shop(spark, source)).withColumn(
        "month", format_month_number("month")
    )
    return with_monthly_growth(monthly_sales).drop("order_count")


def country_yoy_growth(
    spark: SparkSession, source: Source, base_year: int = 2022, next_year: int = 2023
) -> DataFrame:
    """Return year-over-year revenue growth per shipping country, highest first.

    Countries without positive revenue in the base year have no growth rate and are excluded.
    """
    country_revenue = (
        sales(open_shop(spark, source))
        .filter(in_years("order_date", base_year, next_year))
        .groupBy(col("shipping_country").alias("country"))
        .agg(
            sum_if(in_years("order_date", base_year), "revenue_cents").alias(
                "base_cents"
            ),
            sum_if(in_years("order_date", next_year), "revenue_cents").alias(
                "next_cents"
            ),
        )
        .filter(col("base_cents") > 0)
    )
    return country_revenue.select(
        "country",
        cents_to_amount("base_cents").alias(f"rev_{base_year}"),
        cents_to_amount("next_cents").alias(f"rev_{next_year}"),
        cents_to_amount(col("next_cents") - col("base_cents")).alias("abs_growth"),
        percent_change("next_cents", "base_cents").alias("yoy_growth_pct"),
    ).orderBy(desc("yoy_growth_pct"), "country")
