"""Customer value, basket and retention reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, first, row_number

from tillroll.analyses.cohorts import cohort_activity
from tillroll.functions.money import cents_to_amount
from tillroll.functions.ratios import mean_amount, percent_of, rounded_ratio
from tillroll.operators.windows import ntile, running_frame
from tillroll.plans.customers import (
    buyer_type,
    buyers,
    with_revenue_position,
    segmented_sales,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Source, open_shop


def ltv_distribution(
    spark: SparkSession, source: Source, buckets: int = 4
) -> DataFrame:
    """Return the distribution of customer lifetime value (LTV) by segment and quartile.

    Quartiles are exact and computed across all buyers, not per segment. The last quartile has the highest LTV.
    """
    ranked = with_revenue_position(
        buyers(open_shop(spark, source)).drop("country", "first_order", "last_order")
    )
    return (
        ranked.groupBy(
            "segment",
            ntile("position", "customer_count", buckets).alias("ltv_quartile"),
        )
        .agg(
            F.count("*").alias("customer_count"),
            mean_amount(F.sum("revenue_cents"), F.count("*")).alias("avg_ltv"),
            cents_to_amount(F.min("revenue_cents")).alias("min_ltv"),
            cents_to_amount(F.max("revenue_cents")).alias("max_ltv"),
            rounded_ratio(F.sum("total_orders"), F.count("*"), digits=1).alias(
                "avg_orders"
            ),
        )
        .orderBy("segment", "ltv_quartile")
    )


def top_customers(spark: SparkSession, source: Source, count: int = 20) -> DataFrame:
    """Return the top customers by revenue, with their individual and cumulative share of all buyers' revenue.

    Ties are broken by ascending customer ID. The limit is applied before the window and the customer name lookup.
    """
    shop = open_shop(spark, source)
    revenues = materialize(buyers(shop).select("customer_id", "revenue_cents"))
    sort_keys = [desc("revenue_cents"), asc("customer_id")]
    rank_window = Window.orderBy(*sort_keys)
    top_buyers = (
        revenues.orderBy(*sort_keys)
        .limit(count)
        .select(
            "*",
            row_number().over(rank_window).cast("long").alias("rank"),
            F.sum("revenue_cents")
            .over(running_frame(rank_window))
            .alias("running_cents"),
        )
        .withColumn("all_cents", revenues.select(F.sum("revenue_cents")).scalar())
    )
    return (
        shop.customers.join(top_buyers, "customer_id")
        .select(
            "rank",
            "name",
            "segment",
            "country",
            cents_to_amount("revenue_cents").alias("total_revenue"),
            percent_of("revenue_cents", "all_cents").alias("pct_of_total"),
            percent_of("running_cents", "all_cents").alias("cumulative_pct"),
        )
        .orderBy("rank")
        .limit(count)
    )


def repeat_buyer_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of each segment's revenue from repeat and one-time buyers.

    A repeat buyer's first sale also counts as repeat revenue.
    """
    buyer_type_totals = (
        buyers(open_shop(spark, source))
        .groupBy("segment", buyer_type())
        .agg(
            F.count("*").alias("customer_count"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
        .withColumn(
            "segment_cents", F.sum("revenue_cents").over(Window.partitionBy("segment"))
        )
    )
    return buyer_type_totals.select(
        "segment",
        "buyer_type",
        "customer_count",
        cents_to_amount("revenue_cents").alias("total_revenue"),
        mean_amount("revenue_cents", "customer_count").alias(
            "avg_revenue_per_customer"
        ),
        percent_of("revenue_cents", "segment_cents").alias("pct_of_segment_revenue"),
    ).orderBy("segment", "buyer_type")


def basket_metrics(
    spark: SparkSession, source: Source, min_orders: int = 5
) -> DataFrame:
    """Return the average basket size and value per shipping country and customer segment.

    Groups with fewer than ``min_orders`` sales are excluded as too small for a meaningful average.
    """
    return (
        segmented_sales(open_shop(spark, source))
        .groupBy("country", "segment")
        .agg(
            F.count("*").alias("order_count"),
            rounded_ratio(F.sum("line_items"), F.count("*"), digits=2).alias(
                "avg_line_items"
            ),
            rounded_ratio(F.sum("total_units"), F.count("*"), digits=2).alias(
                "avg_units"
            ),
            mean_amount(F.sum("revenue_cents"), F.count("*")).alias("avg_order_value"),
            cents_to_amount(F.max("revenue_cents")).alias("max_order_value"),
        )
        .filter(col("order_count") >= min_orders)
        .orderBy(desc("avg_order_value"), "country", "segment")
    )


def cohort_retention(
    spark: SparkSession,
    source: Source,
    first_cohort: str = "2022-01",
    last_cohort: str = "2022-06",
) -> DataFrame:
    """Return the monthly retention rate of each first-purchase cohort.

    Every customer is active in their cohort month, so that month's active count is the cohort size.
    """
    cohort_window = Window.partitionBy("cohort_month").orderBy("order_month")
    activity = cohort_activity(spark, source, first_cohort, last_cohort)
    return (
        activity.withColumn(
            "cohort_size", first("active_customers").over(cohort_window)
        )
        .select(
            "cohort_month",
            "cohort_size",
            "order_month",
            "active_customers",
            percent_of("active_customers", "cohort_size").alias("retention_pct"),
        )
        .orderBy("cohort_month", "order_month")
    )
