"""Duplicate order detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, struct, xxhash64

from tillroll.functions.money import cents_to_amount, line_cents
from tillroll.operators.groups import with_group_totals
from tillroll.operators.joins import join_parent
from tillroll.plans.sales import filter_dated, join_order_lines
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Source, open_shop

_HEADER_COLUMNS = ["customer_id", "order_date", "shipping_country"]
_LINE_COLUMNS = ["product_id", "quantity", "unit_price"]
_COUNTED_LINE_COLUMNS = [*_LINE_COLUMNS, "repeats"]


def duplicate_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders that duplicate an earlier order under another id, which inflates revenue and loyalty metrics.

    Two dated orders match if customer, date and shipping country are equal and they have the same multiset
    of lines. Every order that matches one with a smaller id is listed with the smallest such id.

    To avoid pairwise comparison, orders that share a header get a fingerprint of their lines. Each is then
    verified, line by line, against the first order with the same fingerprint.
    """
    shop = open_shop(spark, source)
    headers = filter_dated(shop.orders).select("order_id", *_HEADER_COLUMNS)
    header_matches = with_group_totals(
        headers, _HEADER_COLUMNS, alike=count("*")
    ).filter(col("alike") > 1)
    lines = materialize(
        join_order_lines(header_matches, shop)
        .groupBy("order_id", *_HEADER_COLUMNS, *_LINE_COLUMNS)
        .agg(count("*").alias("repeats"))
    )
    fingerprints = lines.groupBy("order_id", *_HEADER_COLUMNS).agg(
        struct(
            *(bit_xor(xxhash64(lit(seed), *_COUNTED_LINE_COLUMNS)) for seed in (1, 2))
        ).alias("fingerprint"),
        count("*").alias("distinct_lines"),
    )
    candidates = with_group_totals(
        fingerprints,
        [*_HEADER_COLUMNS, "fingerprint", "distinct_lines"],
        original_order_id=F.min("order_id"),
    ).filter(col("order_id") != col("original_order_id"))
    return _confirm_duplicates(
        candidates.select("order_id", "original_order_id", "distinct_lines"), lines
    )


def _confirm_duplicates(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep the candidates whose lines all appear in the original order. Their line counts are already equal."""
    original_lines = lines.select(
        col("order_id").alias("original_order_id"), *_COUNTED_LINE_COLUMNS
    )
    return (
        join_parent(lines, candidates, "order_id")
        .join(original_lines, original_lines.columns, "left_semi")
        .groupBy("order_id", "original_order_id", "customer_id", "distinct_lines")
        .agg(
            count("*").alias("matching_lines"),
            F.sum(line_cents() * col("repeats")).alias("cents"),
        )
        .filter(col("matching_lines") == col("distinct_lines"))
        .select(
            "order_id",
            "original_order_id",
            "customer_id",
            cents_to_amount("cents").alias("order_value"),
        )
    )
