"""Order and order line datasets.

Revenue is quantity times the price paid, on orders whose status is exactly ``completed``. Zero and negative
lines are included, and returns are not deducted. A *sale* is a completed order with at least one line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lag,
    lit,
    raise_error,
    try_multiply,
    try_sum,
    when,
)

from tillroll.functions.dates import month_number, year_of
from tillroll.functions.money import cents_to_amounts, line_cents, to_cents
from tillroll.functions.ratios import percent_change
from tillroll.operators.joins import join_parent
from tillroll.operators.sieve import build_key_splitter
from tillroll.plans.reuse import is_precomputed, reusable
from tillroll.schema import COMPLETED, ORDER_ITEMS
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop


def filter_dated(orders: DataFrame) -> DataFrame:
    """Keep the rows with a non-null order date."""
    return orders.filter(col("order_date").isNotNull())


def with_month(orders: DataFrame) -> DataFrame:
    """Add the order date's ``month_number`` as ``month``, dropping rows without an order date."""
    return filter_dated(orders).withColumn("month", month_number("order_date"))


def with_year(orders: DataFrame) -> DataFrame:
    """Add the order date's ``year``, dropping rows without an order date."""
    return filter_dated(orders).withColumn("year", year_of("order_date"))


def completed_orders(shop: Shop) -> DataFrame:
    """Return completed orders, with or without lines."""
    return shop.orders.filter(col("status") == COMPLETED)


def lines_with_revenue(shop: Shop) -> DataFrame:
    """Return all order lines, with the line amount as ``revenue_cents``."""
    return shop.order_items.withColumn("revenue_cents", line_cents())


def join_order_lines(orders: DataFrame, shop: Shop) -> DataFrame:
    """Join the given orders to their lines, including each line's ``revenue_cents``."""
    if shop.bucketed_by_order:
        return lines_with_revenue(shop).join(orders, "order_id")
    return join_parent(lines_with_revenue(shop), orders, "order_id")


def completed_lines(shop: Shop) -> DataFrame:
    """Return the lines of completed orders, with the order's columns."""
    return join_order_lines(completed_orders(shop), shop)


def with_totals(orders: DataFrame, shop: Shop, how: str = "inner") -> DataFrame:
    """Add ``line_items``, ``total_units`` and ``revenue_cents``. Orders without lines are kept only in a left join.

    All lines are aggregated before the join, so a total that overflows 64 bits is initially null. It raises
    an error only if its order is in ``orders``.
    """
    return _check_overflow(
        orders.join(_line_totals(shop), "order_id", how), col("line_items").isNotNull()
    )


def _line_totals(shop: Shop) -> DataFrame:
    lines = shop.order_items.withColumn(
        "cents", try_multiply("quantity", to_cents("unit_price"))
    )
    return lines.groupBy("order_id").agg(
        count("*").alias("line_items"),
        try_sum("quantity").alias("total_units"),
        when(count("cents") == count("*"), try_sum("cents")).alias("revenue_cents"),
    )


def _check_overflow(totals: DataFrame, is_required: Column) -> DataFrame:
    """Raise on overflowed totals where ``is_required`` is true, and set the totals to null in all other rows."""
    overflow = raise_error(
        format_string("The lines of order %d cannot be totalled in 64 bits", "order_id")
    )
    total_columns = ("total_units", "revenue_cents")
    return totals.withColumns(
        {name: when(is_required, coalesce(name, overflow)) for name in total_columns}
    )


@reusable
def order_outcomes(shop: Shop) -> DataFrame:
    """Return the ``sales`` plus a row for every other order id with lines, with the ``sale_count`` per order id."""
    joined = completed_orders(shop).join(_line_totals(shop), "order_id", "right")
    sale_count = count("status").over(Window.partitionBy("order_id"))
    return _check_overflow(joined, col("status").isNotNull()).withColumn(
        "sale_count", sale_count
    )


@reusable
def sales(shop: Shop) -> DataFrame:
    """Return one row per sale, with the order's columns and totals.

    Lines are aggregated before the shuffle, and the join reuses that shuffle. The join is one-to-one, so
    orders with many lines cannot skew it.
    """
    if is_precomputed(shop, order_outcomes):
        return order_outcomes(shop).filter(col("sale_count") > 0).drop("sale_count")
    return with_totals(completed_orders(shop), shop)


def sold_lines(shop: Shop) -> DataFrame:
    """Return the lines of completed orders with ``revenue_cents``, without the order's columns.

    With ``order_outcomes`` precomputed, very few lines are shuffled. A line that does not match an approximate
    membership filter of the unsold order ids is definitely sold. A few sales match as false positives, so a
    second filter selects their lines for an exact join.
    """
    if shop.bucketed_by_order or not is_precomputed(shop, order_outcomes):
        return completed_lines(shop).select(*ORDER_ITEMS.columns, "revenue_cents")
    split_unsold = build_key_splitter(
        order_outcomes(shop).filter(col("sale_count") != 1), "order_id"
    )
    maybe_unsold_lines, definitely_sold_lines = split_unsold(shop.order_items)
    matched_sales = materialize(split_unsold(sales(shop).select("order_id"))[0])
    candidate_lines, _ = build_key_splitter(matched_sales, "order_id")(
        maybe_unsold_lines
    )
    lines = definitely_sold_lines.unionByName(
        join_parent(candidate_lines, matched_sales, "order_id")
    )
    return lines.withColumn("revenue_cents", line_cents())


def orders_with_totals(shop: Shop) -> DataFrame:
    """Return orders of every status with their totals, which are 0 for an order without lines."""
    total_columns = ["line_items", "total_units", "revenue_cents"]
    return with_totals(shop.orders, shop, "left").fillna(0, total_columns)


def with_returned(orders: DataFrame, shop: Shop) -> DataFrame:
    """Add a ``returned`` flag indicating whether the order has at least one return."""
    returned = (
        shop.returns.select("order_id").distinct().withColumn("returned", lit(True))
    )
    return orders.join(returned, "order_id", "left").fillna({"returned": False})


def returned_orders(shop: Shop) -> DataFrame:
    """Select the orders, of any status, that have at least one return."""
    return shop.orders.join(shop.returns.select("order_id").distinct(), "order_id")


def monthly_totals(shop: Shop) -> DataFrame:
    """Compute ``order_count`` and ``revenue_cents`` for each ``month`` with a sale."""
    return (
        with_month(sales(shop))
        .groupBy("month")
        .agg(
            count("*").alias("order_count"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
    )


def with_monthly_growth(monthly_df: DataFrame) -> DataFrame:
    """Sort monthly totals and add growth over the previous row. The global window has only one row per month."""
    previous_revenue = lag("revenue_cents").over(Window.orderBy("month"))
    return (
        monthly_df.withColumn("prev_month_revenue_cents", previous_revenue)
        .select(
            "month",
            "order_count",
            *cents_to_amounts("revenue", "prev_month_revenue"),
            percent_change("revenue_cents", "prev_month_revenue_cents").alias(
                "mom_growth_pct"
            ),
        )
        .orderBy("month")
    )
