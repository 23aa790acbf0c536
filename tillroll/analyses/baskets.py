"""Market basket analyses of products that are bought together.

A *basket* is the set of distinct product ids in a sale, including unknown products. Baskets and purchase
histories are never truncated; see ``tillroll.operators.cooccurrence`` for how large ones are handled efficiently.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from tillroll.functions.ratios import ratio, to_wide_decimal
from tillroll.functions.text import format_id_list
from tillroll.operators.components import connected_components
from tillroll.operators.cooccurrence import co_occurrences
from tillroll.operators.groups import with_group_totals
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.pagerank import pagerank
from tillroll.operators.sequences import frequent_sequences, item_days
from tillroll.plans.sales import completed_lines, filter_dated
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, Source, open_shop


def product_pair_affinity(
    spark: SparkSession, source: Source, min_orders: int = 5
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` baskets, with confidence and lift."""
    baskets = _materialize_baskets("order_id", open_shop(spark, source))
    return co_occurrences(baskets, min_shared=min_orders).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("pair_orders"),
        ratio("shared", "groups_a").alias("confidence_a_to_b"),
        ratio("shared", "groups_b").alias("confidence_b_to_a"),
        ratio(
            to_wide_decimal("shared") * _count_baskets(baskets),
            to_wide_decimal("groups_a") * col("groups_b"),
        ).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession,
    source: Source,
    min_orders: int = 5,
    min_support: float = 0.0001,
    max_size: int = 5,
) -> DataFrame:
    """Find frequent itemsets of products, as candidates for bundles.

    An itemset must appear in at least ``min_orders`` baskets and at least a ``min_support`` fraction of all baskets.
    """
    baskets = _materialize_baskets("order_id", open_shop(spark, source))
    basket_count = _count_baskets(baskets)
    min_support_count = max(
        min_orders, ceil(_to_exact_fraction(min_support) * basket_count)
    )
    return frequent_itemsets(baskets, min_support_count, max_size).select(
        format_id_list(col("items")).alias("product_ids"),
        size("items").cast("long").alias("set_size"),
        col("groups").alias("order_count"),
        ratio("groups", lit(basket_count)).alias("support"),
    )


def frequent_purchase_sequences(
    spark: SparkSession,
    source: Source,
    min_customers: int = 20,
    min_support: float = 0.02,
    max_length: int = 3,
) -> DataFrame:
    """Find frequent sequences of product purchases, to plan follow-up offers.

    A customer supports a sequence by buying its products on strictly increasing dates. A sequence must be supported
    by at least ``min_customers`` customers and at least a ``min_support`` fraction of those with a dated sale.
    """
    purchases = filter_dated(completed_lines(open_shop(spark, source))).select(
        "customer_id", "product_id", "order_date"
    )
    histories = materialize(item_days(purchases.toDF("group", "item", "day")))
    customer_count = _count_baskets(histories)
    min_support_count = max(
        min_customers, ceil(_to_exact_fraction(min_support) * customer_count)
    )
    return frequent_sequences(histories, min_support_count, max_length).select(
        format_id_list(col("items")).alias("product_ids"),
        size("items").cast("long").alias("sequence_length"),
        col("groups").alias("customer_count"),
        ratio("groups", lit(customer_count)).alias("support"),
    )


def product_centrality(
    spark: SparkSession, source: Source, min_orders: int = 2, damping: float = 0.85
) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph using weighted PageRank.

    An edge connects products that co-occur in at least ``min_orders`` baskets, weighted by that count. The scores
    sum to 1, and each is within 0.1% of the exact solution.
    """
    pairs = co_occurrences(
        _materialize_baskets("order_id", open_shop(spark, source)),
        min_shared=min_orders,
    )
    scores = pagerank(
        pairs.select("item_a", "item_b", "shared"), damping, tolerance=0.001
    )
    return scores.toDF("product_id", "neighbour_count", "link_weight", "score")


def product_bundle_groups(
    spark: SparkSession, source: Source, min_orders: int = 3, min_overlap: float = 0.1
) -> DataFrame:
    """Group products into connected components of the co-purchase graph, for shelving and bundling.

    An edge requires at least ``min_orders`` shared baskets and a Jaccard similarity of at least ``min_overlap``.
    The group id is the smallest product id in the component; products without an edge are excluded.
    """
    baskets = _materialize_baskets("order_id", open_shop(spark, source))
    edges = co_occurrences(
        baskets, min_shared=min_orders, min_jaccard=_to_exact_fraction(min_overlap)
    )
    components = materialize(connected_components(edges.select("item_a", "item_b")))
    groups = with_group_totals(
        components, ["component"], group_id=F.min("node"), group_size=count("*")
    )
    return groups.select(col("node").alias("product_id"), "group_id", "group_size")


def similar_products(
    spark: SparkSession,
    source: Source,
    min_similarity: float = 0.2,
    min_buyers: int = 10,
) -> DataFrame:
    """Find the pairs of products that are bought by largely the same customers.

    ``similarity`` is the Jaccard similarity of the two sets of buyers. Among the products with at least
    ``min_buyers`` buyers, every pair that reaches ``min_similarity`` is returned, with exact values.
    """
    customer_products = _materialize_baskets("customer_id", open_shop(spark, source))
    return co_occurrences(
        customer_products,
        min_jaccard=_to_exact_fraction(min_similarity),
        min_groups=min_buyers,
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("shared_buyers"),
        ratio("shared", col("groups_a") + col("groups_b") - col("shared")).alias(
            "similarity"
        ),
    )


def _materialize_baskets(group_col: str, shop: Shop) -> DataFrame:
    """Materialize the distinct products per sale or customer as ``(group, item)`` rows."""
    return materialize(
        completed_lines(shop)
        .select(group_col, "product_id")
        .toDF("group", "item")
        .distinct()
    )


def _count_baskets(baskets: DataFrame) -> int:
    return baskets.select("group").distinct().count()


def _to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to an exact fraction, so floating-point error does not exclude counts on the boundary."""
    return Fraction(threshold).limit_denominator(1_000_000)
