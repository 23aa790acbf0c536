"""Product recommendations using item-based collaborative filtering."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.models.evaluation import combine_metrics, publish_scores
from tillroll.operators.cooccurrence import co_occurrences
from tillroll.operators.groups import first_per_group, repartition_by_key
from tillroll.operators.joins import broadcast_if_small, join_many_to_many, join_parent
from tillroll.operators.windows import RowNumber, sliced_window
from tillroll.plans.products import with_product
from tillroll.plans.sales import completed_lines, filter_dated
from tillroll.sources.scratch import materialize, collect_aggregates
from tillroll.sources.shop import Shop, Source, open_shop

# Two products are neighbours if their shared buyers reach this count and this fraction of their combined buyers.
MIN_SHARED_BUYERS = 3
MIN_BUYER_OVERLAP = Fraction(1, 20)
# Accounts that bought this fraction of the catalogue carry no preference signal, so co-occurrence counts exclude them.
CATALOGUE_WIDE_THRESHOLD = Fraction(9, 10)

# Smoothing pseudo-count of buyers with no other purchases, which damps the influence of rarely bought products.
_PRIOR_BUYERS = 5
# Customers with more products than this are heavy buyers, and their histories are processed in chunks.
_PRODUCTS_PER_PIECE = 1_000
_OFFERS_PER_TASK = 1_000_000
_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
_CUSTOMER_CHUNK_KEY = ["customer_id", "piece"]


def product_recommendations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date = date(2023, 7, 1),
    count: int = 10,
) -> DataFrame:
    """Recommend to each buyer the top ``count`` products that they had not bought before ``cutoff``.

    A product's score is its popularity among all buyers plus the uplift from the customer's own purchases.
    ``hit`` indicates whether the customer bought it on or after the cutoff. The quality table compares the hit
    count with a baseline that recommends the most popular products to everyone.
    """
    shop = open_shop(spark, source)
    purchases = materialize(_label_purchases(shop, cutoff))
    history = purchases.filter("owned").select(*_CUSTOMER_PRODUCT_KEY)
    customers = history.groupBy("customer_id").agg(F.count("*").alias("products"))
    customers = materialize(customers).withColumn(
        "pieces", ceil(col("products") / _PRODUCTS_PER_PIECE)
    )
    heavy_buyers = materialize(customers.filter(col("pieces") > 1))
    buyer_counts = materialize(_count_buyers(history))
    customer_count, owned_count = collect_aggregates(
        customers, customers=F.count("*"), owned=zeroifnull(F.sum("products"))
    )
    popular = materialize(
        _recommend_popular(
            purchases,
            customers,
            heavy_buyers,
            _rank_by_popularity(buyer_counts, shop),
            count,
        )
    )
    neighbours = _find_item_neighbours(
        history, customers, buyer_counts, shop, customer_count
    )

    personalised_count = collect_aggregates(
        neighbours, rows=zeroifnull(F.sum(col("source_buyers") + col("wide_buyers")))
    ).rows
    num_tasks = (
        personalised_count + owned_count + count * customer_count
    ) / _OFFERS_PER_TASK
    personalised = join_many_to_many(
        history.dropna().toDF("customer_id", "source"), neighbours, "source", num_tasks
    ).drop("source")
    candidates = personalised.unionByName(popular, allowMissingColumns=True)
    candidates = candidates.unionByName(purchases, allowMissingColumns=True)
    scores = _select_top_candidates(
        _score_candidates(
            candidates, customers, heavy_buyers, customer_count, num_tasks
        ),
        count,
    )

    def evaluate(saved_scores: DataFrame) -> DataFrame:
        hit_metrics = saved_scores.select(
            F.count("*").alias("recommendations"), count_if("hit").alias("hits")
        )
        return combine_metrics(
            hit_metrics, popular.select(count_if("hit").alias("hits_of_most_bought"))
        )

    return publish_scores("recommendations", scores, evaluate, output)


def _label_purchases(shop: Shop, cutoff: date) -> DataFrame:
    """Flag each customer-product pair as ``owned`` if bought before ``cutoff``, and ``hit`` if bought on or after it.

    Only distinct product ids are joined to the catalogue. Unknown products are rare, so removing them seldom
    requires a shuffle.
    """
    product_ids = shop.order_items.select("product_id").distinct()
    unknown_ids = materialize(
        product_ids.join(with_product(product_ids, shop), "product_id", "left_anti")
    )
    lines = filter_dated(completed_lines(shop)).filter(col("product_id").isNotNull())
    is_hit = col("customer_id").isNotNull() & bool_or(col("order_date") >= cutoff)
    return (
        join_parent(lines, unknown_ids, "product_id", "left_anti")
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(bool_or(col("order_date") < cutoff).alias("owned"), is_hit.alias("hit"))
    )


def _score_candidates(
    candidates: DataFrame,
    customers: DataFrame,
    heavy_buyers: DataFrame,
    customer_count: int,
    num_tasks: float,
) -> DataFrame:
    """Compute the ``score`` of each unowned candidate. Each purchase contributes less the longer the history is.

    The candidates are by far the largest input, so they are shuffled only once: by customer, salted with ``piece`` for
    ``heavy_buyers``. Gains are rounded up to integers so that their sums, and hence the ranking, are deterministic.
    """
    salt = zeroifnull(pmod(xxhash64("product_id"), col("pieces")))
    salted = join_parent(candidates, heavy_buyers, "customer_id", "left").select(
        salt.alias("piece"), *candidates.columns
    )
    customer_chunks = customers.withColumn(
        "piece", explode(sequence(lit(0), col("pieces") - 1))
    )
    gain = ceil(_uplift(customer_count) / sqrt("products"))
    return (
        repartition_by_key(salted, num_tasks, *_CUSTOMER_CHUNK_KEY)
        .join(customer_chunks.hint("shuffle_hash"), _CUSTOMER_CHUNK_KEY, "left")
        .groupBy(
            *_CUSTOMER_CHUNK_KEY,
            "product_id",
            (zeroifnull("pieces") > 1).alias("in_pieces"),
        )
        .agg(
            (F.max("buyers") + zeroifnull(F.sum(gain))).alias("score"),
            *((count_if(flag) > 0).alias(flag) for flag in ("owned", "hit")),
        )
        .filter(col("score").isNotNull() & ~col("owned"))
    )


def _select_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Return each customer's top ``count`` candidates. Only heavy buyers' per-chunk top candidates are re-ranked."""
    sort_order = [desc("score"), "product_id"]
    is_chunked = col("in_pieces")
    top_per_chunk = first_per_group(
        candidates, _CUSTOMER_CHUNK_KEY, sort_order, count, position="rank"
    )
    top_per_chunk = materialize(
        top_per_chunk.withColumn("score", when(is_chunked, col("score")))
    )
    reranked = first_per_group(
        top_per_chunk.filter(is_chunked),
        ["customer_id"],
        sort_order,
        count,
        position="rank",
    )
    return (
        top_per_chunk.filter(~is_chunked)
        .unionByName(reranked)
        .select("customer_id", "rank", "product_id", "hit")
    )


def _rank_by_popularity(buyer_counts: DataFrame, shop: Shop) -> DataFrame:
    """Rank all products by descending number of ``buyers``, storing the rank in ``place``."""
    products = (
        shop.products.select("product_id")
        .join(buyer_counts, "product_id", "left")
        .fillna({"buyers": 0})
    )
    ranking = sliced_window(
        products,
        order_by=["buyers"],
        descending=True,
        tie_break=["product_id"],
        place=RowNumber(),
    )
    return materialize(ranking)


def _recommend_popular(
    purchases: DataFrame,
    customers: DataFrame,
    heavy_buyers: DataFrame,
    ranking: DataFrame,
    count: int,
) -> DataFrame:
    """Return each customer's ``count`` unowned products with the most ``buyers``, and whether each is a ``hit``.

    Their rank is at most the customer's number of owned products plus ``count``. That fits in the first page of
    ``ranking``, except for ``heavy_buyers``, whose pages are distributed across tasks.
    """
    page_size = _PRODUCTS_PER_PIECE + count
    max_rank = col("products") + count
    rank = col("place")

    def select_top_per_page(
        accounts: DataFrame, account_purchases: DataFrame, products: DataFrame
    ) -> DataFrame:
        pages = accounts.withColumn(
            "page", explode(sequence(lit(1), max_rank, lit(page_size)))
        )
        purchased_ranks = (
            join_parent(account_purchases, products, "product_id")
            .groupBy("customer_id", (rank - (rank - 1) % page_size).alias("page"))
            .agg(
                *(
                    collect_list(when(col(flag), rank)).alias(flag)
                    for flag in ("owned", "hit")
                )
            )
        )
        owned_ranks, hit_ranks = (coalesce(flag, array()) for flag in ("owned", "hit"))
        unowned_ranks = array_except(
            sequence("page", least(col("page") + page_size - 1, max_rank)), owned_ranks
        )
        candidates = pages.join(purchased_ranks, ["customer_id", "page"], "left")
        candidates = candidates.withColumn(
            "place", explode(F.slice(unowned_ranks, 1, count))
        )
        candidates = candidates.select(
            "customer_id", "place", array_contains(hit_ranks, rank).alias("hit")
        )
        return join_parent(candidates, products, "place")

    first_page = broadcast_if_small(ranking.filter(rank <= page_size), page_size)
    regular_recs = select_top_per_page(
        customers.filter(col("pieces") == 1), purchases, first_page
    )
    heavy_recs = select_top_per_page(
        heavy_buyers,
        join_parent(purchases, heavy_buyers, "customer_id", "left_semi"),
        ranking,
    )
    heavy_recs = first_per_group(
        heavy_recs, ["customer_id"], ["place"], count, position="rank"
    ).drop("rank")
    return regular_recs.unionByName(heavy_recs).select(
        *_CUSTOMER_PRODUCT_KEY, "buyers", "hit"
    )


def _find_item_neighbours(
    history: DataFrame,
    customers: DataFrame,
    buyer_counts: DataFrame,
    shop: Shop,
    customer_count: int,
) -> DataFrame:
    """Return one row per ``source`` product and co-purchased product with positive uplift.

    Association is measured per pair, from the two products' own buyers. A catalogue-wide account is excluded only
    from the counts of the products it owns, so customers who bought neither product never disqualify a pair.

    Each row carries the small counts that ``_uplift`` needs, as they take fewer bytes to shuffle than the uplift itself.
    """

    def build_edge(source: str, target: str) -> Column:
        return struct(
            col(f"item_{source}").alias("source"),
            col(f"groups_{source}").alias("source_buyers"),
            col(f"item_{target}").alias("product_id"),
            col(f"groups_{target}").alias("choosers"),
            "shared",
        )

    numerator, denominator = CATALOGUE_WIDE_THRESHOLD.as_integer_ratio()
    catalogue_wide = customers.filter(
        col("products") * denominator >= shop.products.count() * numerator
    )
    filtered_history = (
        history
        if catalogue_wide.isEmpty()
        else materialize(
            join_parent(history, catalogue_wide, "customer_id", "left_anti")
        )
    )
    pairs = co_occurrences(
        filtered_history.toDF("group", "item"), MIN_SHARED_BUYERS, MIN_BUYER_OVERLAP
    )
    edges = join_parent(
        pairs.select(inline(array(build_edge("a", "b"), build_edge("b", "a")))),
        buyer_counts,
        "product_id",
    )
    edges = edges.withColumn("wide_buyers", col("buyers") - col("choosers")).drop(
        "choosers"
    )
    return materialize(edges.filter(_uplift(customer_count) > 0))


def _uplift(customer_count: int) -> Column:
    """Estimate the extra buyers a product would gain if all customers behaved like the source product's buyers."""
    conditional_probability = col("shared") / (col("source_buyers") + _PRIOR_BUYERS)
    return conditional_probability * customer_count - (
        col("buyers") - col("wide_buyers")
    )


def _count_buyers(history: DataFrame) -> DataFrame:
    return history.groupBy("product_id").agg(F.count("*").alias("buyers"))
