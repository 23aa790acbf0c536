"""Customer-level purchase analyses."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.money import cents_to_amount, sum_if
from tillroll.functions.ratios import ratio
from tillroll.functions.text import normalize_ascii
from tillroll.operators.components import connected_components
from tillroll.operators.groups import top_per_group, with_group_totals
from tillroll.operators.windows import (
    GroupSize,
    GroupSum,
    Lag,
    RowNumber,
    RunningSum,
    sliced_window,
)
from tillroll.plans.customers import buyer_type, buyers, totals_per_customer
from tillroll.plans.products import with_product
from tillroll.plans.sales import completed_lines, filter_dated, sales
from tillroll.schema import CATEGORIES
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Source, open_shop


def customer_lifetime_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's order count, lifetime revenue, first and last order, and buyer type."""
    return buyers(open_shop(spark, source)).select(
        "customer_id",
        "segment",
        "country",
        "total_orders",
        cents_to_amount("revenue_cents").alias("lifetime_revenue"),
        "first_order",
        "last_order",
        buyer_type(),
    )


def buyer_types(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each buyer as one-time or repeat, without reading any monetary columns."""
    return buyers(open_shop(spark, source)).select(
        "customer_id", "segment", "total_orders", buyer_type()
    )


def customer_order_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's dated sales in chronological order.

    Also returns the days since the previous sale, the customer's cumulative revenue, and the ratio of the sale's
    value to the mean of all that customer's sales. Sales on the same day are ordered by order id.
    """
    history = sliced_window(
        filter_dated(sales(open_shop(spark, source))).select(
            "order_id", "customer_id", "order_date", "revenue_cents"
        ),
        partition_by=["customer_id"],
        order_by=["order_date", "order_id"],
        order_number=RowNumber(),
        previous_date=Lag("order_date"),
        running_cents=RunningSum("revenue_cents"),
        customer_cents=GroupSum("revenue_cents"),
        customer_orders=GroupSize(),
    )
    return history.select(
        "order_id",
        "customer_id",
        "order_date",
        cents_to_amount("revenue_cents").alias("order_value"),
        "order_number",
        datediff("order_date", "previous_date")
        .cast("long")
        .alias("days_since_previous"),
        cents_to_amount("running_cents").alias("running_revenue"),
        ratio("revenue_cents", ratio("customer_cents", "customer_orders")).alias(
            "value_to_mean"
        ),
    )


def customer_top_products(
    spark: SparkSession, source: Source, places: int = 3
) -> DataFrame:
    """Return each customer's top products by spend, with their share of that customer's revenue.

    Products with equal revenue share a rank, so a customer can have more than ``places`` rows.
    """
    # The customer's subtotal row always ranks first, so one pass finds both the total and the top products.
    spend = (
        completed_lines(open_shop(spark, source))
        .groupingSets(
            [["customer_id", "product_id"], ["customer_id"]],
            "customer_id",
            "product_id",
        )
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )
    is_total = col("product_id").isNull()
    spend = spend.withColumn("standing", struct(is_total, "revenue_cents"))
    top_ranked = top_per_group(
        spend, ["customer_id"], "standing", places + 1, rank="place"
    )
    customer_cents = F.max(when(is_total, col("revenue_cents"))).over(
        Window.partitionBy("customer_id")
    )
    return top_ranked.select(
        "customer_id",
        "product_id",
        (col("place") - 1).alias("product_rank"),
        "units",
        cents_to_amount("revenue_cents").alias("revenue"),
        ratio("revenue_cents", customer_cents).alias("customer_share"),
    ).filter(~is_total)


def customer_category_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each customer's revenue into one column per documented category, for cross-selling.

    ``other_revenue`` covers variant spellings, other categories and unknown products. Non-buyers get zeros.
    """
    shop = open_shop(spark, source)
    category = col("category")
    pivot_conditions = {
        re.sub(r"\W+", "_", label.lower()): category == label for label in CATEGORIES
    }
    pivot_conditions["other_revenue"] = category.isNull() | ~category.isin(*CATEGORIES)
    pivot_conditions["total_revenue"] = lit(True)
    spend = (
        with_product(completed_lines(shop), shop, "left")
        .groupBy("customer_id")
        .agg(
            *(
                cents_to_amount(sum_if(condition, "revenue_cents")).alias(name)
                for name, condition in pivot_conditions.items()
            )
        )
    )
    return (
        shop.customers.select("customer_id")
        .join(spend, "customer_id", "left")
        .fillna(0.0, list(pivot_conditions))
    )


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve accounts of the same buyer into identity groups, with their combined lifetime revenue.

    Accounts match on email address, or on name, country and signup date, ignoring leading and trailing
    spaces and ASCII case. Each connected component of matches is a group, identified by its smallest customer id.
    """
    shop = open_shop(spark, source)
    components = connected_components(
        _build_identity_edges(shop.customers)
    ).withColumnRenamed("node", "customer_id")
    accounts = materialize(
        shop.customers.join(components, "customer_id", "left")
        .join(totals_per_customer(sales(shop)), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("component", "customer_id").alias("component"),
            zeroifnull("revenue_cents").alias("revenue_cents"),
        )
    )
    return with_group_totals(
        accounts,
        ["component"],
        group_id=F.min("customer_id"),
        group_size=count("*"),
        group_cents=F.sum("revenue_cents"),
    ).select(
        "customer_id",
        "group_id",
        "group_size",
        cents_to_amount("group_cents").alias("group_revenue"),
    )


def _build_identity_edges(customers: DataFrame) -> DataFrame:
    """Link each account to the smallest id with the same match key, forming a star graph to avoid all-pairs edges."""
    email = normalize_ascii("email")
    name = normalize_ascii("name")
    email_keys = customers.filter(email.contains("@")).select(
        "customer_id", email.alias("mailbox")
    )
    profile_keys = customers.filter(
        (name != "") & col("signup_date").isNotNull()
    ).select("customer_id", name.alias("person"), "country", "signup_date")
    match_keys = email_keys.unionByName(profile_keys, allowMissingColumns=True)
    return (
        with_group_totals(
            match_keys,
            ["mailbox", "person", "country", "signup_date"],
            first_id=F.min("customer_id"),
        )
        .filter(col("customer_id") != col("first_id"))
        .select("first_id", "customer_id")
    )
