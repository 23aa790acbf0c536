"""Deterministic sampling of sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillroll.functions.draws import KeyedRandom
from tillroll.functions.money import cents_to_amount
from tillroll.plans.sales import (
    completed_orders,
    filter_dated,
    join_order_lines,
    sales,
    with_year,
)
from tillroll.schema import ORDER_ITEMS, ORDERS
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.sources.versions import new_version


def sampled_revenue_estimate(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    one_in: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Estimate yearly revenue from a deterministic sample of dated sales and all their order lines.

    Sales are sampled by a hash of the order ID, so both tables are filtered at scan time, before any join. The
    sample is written as ``shop_orders`` and ``shop_order_items``, so ``output`` can be used as a source for
    analyses that need only those tables. ``order_count`` is exact.
    """
    shop = open_shop(spark, source)
    is_sampled = KeyedRandom("order_id", seed).integer("sample", 1, one_in) == 1
    orders = filter_dated(completed_orders(shop)).filter(is_sampled)
    with new_version(spark, output, "sampled sales") as version:
        lines = join_order_lines(orders, shop).filter(is_sampled)
        lines = version.write(
            ORDER_ITEMS.stored_name, lines.select(*ORDER_ITEMS.columns)
        )
        version.write(
            ORDERS.stored_name,
            orders.join(lines.select("order_id").distinct(), "order_id", "left_semi"),
        )

    sample_estimates = (
        with_year(sales(Shop(spark, version.folder)))
        .groupBy("year")
        .agg(
            count("*").alias("sampled_orders"),
            cents_to_amount(one_in * F.sum("revenue_cents")).alias("estimated_revenue"),
        )
    )
    exact_counts = (
        with_year(sales(shop)).groupBy("year").agg(count("*").alias("order_count"))
    )
    return exact_counts.join(sample_estimates, "year", "left").fillna(0)
