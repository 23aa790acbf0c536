"""Estimates from Spark's mergeable sketches. Each task shuffles one sketch of bounded size per group."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    call_function,
    col,
    collect_list,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    substring_index,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from tillroll.functions.dates import format_month_number
from tillroll.functions.money import cents_to_amount
from tillroll.plans.customers import buyers, segmented_sales
from tillroll.plans.products import with_category
from tillroll.plans.sales import (
    completed_lines,
    completed_orders,
    with_month,
    with_year,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Source, open_shop
from tillroll.sources.versions import new_version

# 2**14 buckets give distinct counts a standard error of 0.8%, so a 5% error bound is six standard errors.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_active_buyers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per shipping country by month, year and all time, to within 5%.

    Writes one HyperLogLog sketch per month and country to ``buyer_sketches`` and derives all estimates from
    that table. ``estimate_active_buyers_from_sketches`` can recompute them without reading the orders.
    """
    sketches = (
        with_month(completed_orders(open_shop(spark, source)))
        .groupBy("month", col("shipping_country").alias("country"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("buyers"),
        )
        .withColumn("month", format_month_number("month"))
    )
    with new_version(spark, output, "buyer sketches") as version:
        return estimate_active_buyers_from_sketches(
            version.write("buyer_sketches", sketches)
        )


def estimate_active_buyers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge saved sketches. ``period`` is a month, a year or ``all``; a null country means all countries."""
    periods = array("month", substring_index("month", "-", 1), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupingSets([["period", "country"], ["period"]], "period", "country")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (50, 90, 99),
    min_orders: int = 5,
) -> DataFrame:
    """Estimate order value percentiles per shipping country and segment, since means can be misleading."""
    group_stats = (
        segmented_sales(open_shop(spark, source))
        .groupBy("country", "segment")
        .agg(
            count("*").alias("order_count"),
            _revenue_quantiles(percentiles).alias("cents"),
        )
        .filter(col("order_count") >= min_orders)
    )
    quantiles = [
        cents_to_amount(col("cents")[index]).alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return group_stats.select("country", "segment", "order_count", *quantiles)


def approx_ltv_cut_points(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate lifetime value thresholds for assigning customers to tiers without a sort."""
    return (
        buyers(open_shop(spark, source))
        .agg(
            count("*").alias("customer_count"),
            _revenue_quantiles(percentiles).alias("cuts"),
        )
        .select("customer_count", posexplode("cuts").alias("index", "cents"))
        .select(
            get(lit(list(percentiles)), "index").cast("long").alias("percentile"),
            "customer_count",
            cents_to_amount("cents").alias("cut_point"),
        )
    )


def _revenue_quantiles(percentiles: Sequence[int]) -> Column:
    return approx_percentile(
        "revenue_cents",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Find each year's most frequently ordered products, with a bounded counting error.

    Returns every product with at least ``min_share`` of the year's completed lines, and none below 80% of
    that share. Counts come from a frequent-items sketch, with an error under 10% of ``min_share``.
    """
    max_error = min_share / 10
    threshold = min_share - max_error
    # The count error is at most 3.5 * lines / counters, and at most 1 / threshold products can reach the threshold.
    num_counters = ceil(3.5 / max_error)
    max_candidates = ceil(1 / (threshold - max_error))
    top_products = call_function(
        "approx_top_k", col("product_id"), lit(max_candidates), lit(num_counters)
    )
    return (
        with_year(completed_lines(open_shop(spark, source)))
        .groupBy("year")
        .agg(count("*").alias("year_lines"), top_products.alias("leaders"))
        .select(
            "year", "year_lines", inline("leaders").alias("product_id", "approx_lines")
        )
        .filter(col("approx_lines") >= threshold * col("year_lines"))
        .select("year", "product_id", "year_lines", "approx_lines")
    )


def approx_category_buyer_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many buyers each pair of categories shares, to size cross-selling audiences.

    Buyers are aggregated into one theta sketch per category, and only sketches are joined, one pair per result row.
    Both estimates have an error within 5% of the number of buyers in either category.
    """
    shop = open_shop(spark, source)
    sketches = materialize(
        with_category(completed_lines(shop), shop)
        .groupBy("category")
        .agg(theta_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("buyers"))
    )
    # Collect only the category names into one task, then repartition the pairs before joining the sketches.
    categories = sketches.select(sort_array(collect_list("category")).alias("labels"))
    pairs = (
        categories.select("labels", posexplode("labels").alias("place", "category_b"))
        .select(
            "category_b",
            explode(F.slice("labels", 1, col("place"))).alias("category_a"),
        )
        .repartition(spark.sparkContext.defaultParallelism, "category_a", "category_b")
        .join(sketches.toDF("category_a", "buyers_a"), "category_a")
        .join(sketches.toDF("category_b", "buyers_b"), "category_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("buyers_a", "buyers_b", DISTINCT_SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("buyers_a", "buyers_b")
    )
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )
