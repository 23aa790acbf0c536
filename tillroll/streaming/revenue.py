"""Streaming revenue aggregations by month and by customer.

Both jobs keep one row per live order with its latest state and line totals, regardless of whether the order
or its lines arrive first. Each micro-batch retracts its orders' previous contributions and adds their new
ones, so cancellations, date corrections and late-arriving lines are all handled the same way.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from tillroll.functions.dates import month_key
from tillroll.functions.money import cents_to_amount, line_cents
from tillroll.operators.groups import sum_columns
from tillroll.plans.customers import buyer_type, totals_per_customer
from tillroll.plans.sales import filter_dated, sales, with_monthly_growth
from tillroll.schema import (
    COMPLETED,
    DATE,
    TIMESTAMP,
    INTEGER,
    ORDER_FEED,
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    ORDERS,
    TEXT,
    columns,
)
from tillroll.sources.keyed import KeyedTable, Update
from tillroll.sources.pruning import build_range_filter
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, process_feeds

COUNTED_LINES = KeyedTable(
    "counted_lines",
    columns(item_id=INTEGER, order_id=INTEGER, revenue_cents=INTEGER),
    key=("item_id",),
    append_only=True,
)
LIVE_ORDERS = KeyedTable(
    "live_orders",
    columns(
        order_id=INTEGER,
        event_time=TIMESTAMP,
        message_id=INTEGER,
        customer_id=INTEGER,
        order_date=DATE,
        status=TEXT,
        line_count=INTEGER,
        revenue_cents=INTEGER,
    ),
    key=("order_id",),
)
MONTHLY_REVENUE = KeyedTable(
    "monthly_revenue",
    columns(month=TEXT, order_count=INTEGER, revenue_cents=INTEGER),
    key=("month",),
)
CUSTOMER_VALUE = KeyedTable(
    "customer_value",
    columns(customer_id=INTEGER, total_orders=INTEGER, revenue_cents=INTEGER),
    key=("customer_id",),
    summed=True,
)


def stream_monthly_revenue(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update monthly revenue from live orders and lines, retracting cancelled revenue."""
    store = process_feeds(
        open_shop(spark, source),
        output,
        pace,
        feeds=[ORDER_FEED, ORDER_ITEM_FEED],
        tables=[COUNTED_LINES, LIVE_ORDERS, MONTHLY_REVENUE],
        apply=_update_monthly_revenue,
    )
    return with_monthly_growth(store.read(MONTHLY_REVENUE)).drop("prev_month_revenue")


def _update_monthly_revenue(
    update: Update, messages: DataFrame, lines: DataFrame
) -> None:
    deltas = filter_dated(
        _upsert_orders_and_get_deltas(update, messages, lines)
    ).select(
        month_key("order_date").alias("month"),
        col("sales").alias("order_count"),
        "revenue_cents",
    )
    update.add(MONTHLY_REVENUE, deltas, remove_when=col("order_count") == 0)


def stream_customer_lifetime_value(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each customer's lifetime value and buyer type from stored and live orders.

    Live messages for orders that are already stored are ignored to avoid double counting. Each micro-batch
    only appends per-customer deltas. When the stored orders or lines change, all customer totals are
    recomputed and the differences are also appended as deltas.
    """
    shop = open_shop(spark, source)
    store = process_feeds(
        shop,
        output,
        pace,
        feeds=[ORDER_FEED, ORDER_ITEM_FEED],
        tables=[COUNTED_LINES, LIVE_ORDERS, CUSTOMER_VALUE],
        apply=partial(_update_customer_value, shop),
        stored=[ORDERS.stored_name, ORDER_ITEMS.stored_name],
        reconcile=_reconcile_customer_value,
    )
    return store.read(CUSTOMER_VALUE).select(
        "customer_id",
        "total_orders",
        cents_to_amount("revenue_cents").alias("lifetime_revenue"),
        buyer_type(),
    )


def _reconcile_customer_value(shop: Shop, update: Update) -> None:
    stored_totals = totals_per_customer(sales(shop)).select(
        *CUSTOMER_VALUE.schema.names
    )
    live_sales = _exclude_stored_orders(
        _to_signed_sales(update.before.read(LIVE_ORDERS), sign=1), shop.orders
    )
    retractions = update.before.read(CUSTOMER_VALUE).selectExpr(
        "customer_id", "-total_orders", "-revenue_cents"
    )
    update.add(CUSTOMER_VALUE, stored_totals.union(live_sales).union(retractions))


def _update_customer_value(
    shop: Shop, update: Update, messages: DataFrame, lines: DataFrame
) -> None:
    deltas = _upsert_orders_and_get_deltas(update, messages, lines)
    stored_orders = shop.reopened().orders.filter(
        build_range_filter(deltas, "order_id")
    )
    update.add(CUSTOMER_VALUE, _exclude_stored_orders(deltas, stored_orders))


def _exclude_stored_orders(
    live_sales: DataFrame, stored_orders: DataFrame
) -> DataFrame:
    live_only_sales = live_sales.dropna(subset="customer_id").join(
        stored_orders, "order_id", "left_anti"
    )
    return live_only_sales.select(
        "customer_id", col("sales").alias("total_orders"), "revenue_cents"
    )


def _upsert_orders_and_get_deltas(
    update: Update, messages: DataFrame, lines: DataFrame
) -> DataFrame:
    """Upsert the affected orders and return sales deltas: their new sales and their negated previous sales."""
    ordering_cols = ["event_time", "message_id"]
    state_cols = [*ordering_cols, "customer_id", "order_date", "status"]
    line_revenue = lines.select(
        "item_id", "order_id", line_cents().alias("revenue_cents")
    ).dropna()
    new_lines = update.insert_new(COUNTED_LINES, line_revenue)
    incoming_rows = (
        messages.dropna(subset=["order_id", "event_time"])
        .select("order_id", *state_cols)
        .unionByName(
            new_lines.drop("item_id").withColumn("line_count", lit(1)),
            allowMissingColumns=True,
        )
    )
    existing_orders = update.before.lookup(
        LIVE_ORDERS, incoming_rows.select("order_id")
    )
    # Line rows have a null event_time here, so any order message takes precedence in max_by.
    merged_orders = (
        existing_orders.unionByName(incoming_rows)
        .groupBy("order_id")
        .agg(
            max_by(struct(*state_cols), struct(*ordering_cols)).alias("newest"),
            *sum_columns("line_count", "revenue_cents")
        )
    )
    updated_orders = update.upsert(LIVE_ORDERS, merged_orders.select("*", "newest.*"))
    return _to_signed_sales(updated_orders, sign=1).unionByName(
        _to_signed_sales(existing_orders, sign=-1)
    )


def _to_signed_sales(orders: DataFrame, sign: int) -> DataFrame:
    return orders.filter((col("status") == COMPLETED) & (col("line_count") > 0)).select(
        "order_id",
        "customer_id",
        "order_date",
        lit(sign).alias("sales"),
        (sign * col("revenue_cents")).alias("revenue_cents"),
    )
