"""Category and product reports. The unpartitioned windows here process only one row per category."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank

from tillroll.functions import ColumnOrName
from tillroll.functions.money import cents_to_amount, cents_to_amounts
from tillroll.functions.ratios import percent_of, ratio
from tillroll.operators.groups import top_per_group
from tillroll.plans.products import category_order_counts, product_sales
from tillroll.sources.shop import Source, open_shop


def _rank_by(measure: ColumnOrName) -> Column:
    return rank().over(Window.orderBy(desc(measure))).cast("long")


def category_profitability(spark: SparkSession, source: Source) -> DataFrame:
    """Rank product categories by revenue and profit.

    ``units_sold`` counts order lines here, not their quantities. Tied categories share a rank.
    """
    category_totals = (
        product_sales(open_shop(spark, source))
        .groupBy("category")
        .agg(
            F.sum("line_count").alias("units_sold"),
            F.sum("revenue_cents").alias("gross_revenue_cents"),
            F.sum("profit_cents").alias("gross_profit_cents"),
        )
        .withColumn(
            "total_cost_cents", col("gross_revenue_cents") - col("gross_profit_cents")
        )
    )
    return category_totals.select(
        "category",
        "units_sold",
        *cents_to_amounts("gross_revenue", "total_cost", "gross_profit"),
        percent_of("gross_profit_cents", "gross_revenue_cents").alias("margin_pct"),
        _rank_by("gross_revenue_cents").alias("revenue_rank"),
        _rank_by("gross_profit_cents").alias("profit_rank"),
    ).orderBy("revenue_rank", "category")


def category_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Rank product categories by return rate.

    A return covers a whole order, so it counts once in every category of that order. The rate divides returned
    orders of any status by completed orders, so it can exceed 100%. Ranks use the unrounded rate.
    """
    counts = category_order_counts(open_shop(spark, source)).filter(
        col("completed_orders") > 0
    )
    return counts.select(
        "category",
        "completed_orders",
        "returned_orders",
        percent_of("returned_orders", "completed_orders", digits=2).alias(
            "return_rate_pct"
        ),
        _rank_by(ratio("returned_orders", "completed_orders")).alias("return_rank"),
    ).orderBy("return_rank", "category")


def top_products_by_category(
    spark: SparkSession, source: Source, places: int = 3
) -> DataFrame:
    """Return the top products by revenue in each category, with their margins.

    Products with equal revenue share a rank, so a category can have more than ``places`` rows.
    """
    products = product_sales(open_shop(spark, source))
    return (
        top_per_group(
            products, ["category"], "revenue_cents", places, rank="rank_in_category"
        )
        .orderBy("category", "rank_in_category", "product_id")
        .select(
            "category",
            "rank_in_category",
            "product_name",
            cents_to_amount("price_cents").alias("price"),
            "units_sold",
            cents_to_amount("revenue_cents").alias("total_revenue"),
            cents_to_amount("profit_cents").alias("total_profit"),
            percent_of("profit_cents", "revenue_cents").alias("margin_pct"),
        )
    )
