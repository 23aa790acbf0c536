"""Incrementally refresh the monthly revenue table as orders and order items are corrected.

Alongside the monthly aggregates, the job stores each order's total and revenue month. An order change can
therefore be applied without reading its items, and an item change only needs that item's previous value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from tillroll.functions.dates import format_month_number, month_number
from tillroll.functions.money import cents_to_amount, line_cents
from tillroll.loading.upserts import (
    effective_changes,
    read_changed_rows,
    make_tracked_table,
)
from tillroll.operators.groups import upsert_rows, sum_columns
from tillroll.operators.joins import broadcast_if_small
from tillroll.plans.changes import latest_changes
from tillroll.schema import (
    COMPLETED,
    INTEGER,
    ORDER_ITEMS,
    ORDERS,
    TEXT,
    Table,
    columns,
)
from tillroll.sources.keyed import KeyedTable, TableStore, Update
from tillroll.sources.pruning import build_range_filter
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.threads import parallel_map

MONTHLY_REVENUE = KeyedTable(
    "monthly_revenue",
    columns(
        month=TEXT,
        line_count=INTEGER,
        revenue_cents=INTEGER,
        original_lines=INTEGER,
        original_cents=INTEGER,
    ),
    key=("month",),
)
ORDER_TOTALS = KeyedTable(
    "order_totals",
    columns(order_id=INTEGER, month=INTEGER, line_count=INTEGER, revenue_cents=INTEGER),
    ("order_id",),
)
_CHANGE_TABLES = {
    table: make_tracked_table(table, f"changed_{table.name}")
    for table in (ORDERS, ORDER_ITEMS)
}
_TABLES = (MONTHLY_REVENUE, ORDER_TOTALS, *_CHANGE_TABLES.values())
_TOTALS = ["line_count", "revenue_cents"]


def refresh_monthly_revenue(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply order and order item changes to the monthly revenue table and flag the restated months.

    The first run saves the revenue of the stored tables as a fixed baseline, ``revenue_before``. Each run then
    recomputes only the orders affected by its staged changes and rewrites only their months, including months
    that an order moved out of. Applied changes are tracked in ``output``, so replaying a change is a no-op.
    """
    shop = open_shop(spark, source)
    store = TableStore(spark, output)
    if not store.version:
        with store.update(_TABLES) as update:
            _initialize_totals(shop, update)
    with store.update(_TABLES) as update:
        is_empty_month = (col("line_count") == 0) & (col("original_lines") == 0)
        update.add(
            MONTHLY_REVENUE, _apply_changes(shop, update), remove_when=is_empty_month
        )
    return store.read(MONTHLY_REVENUE).select(
        "month",
        cents_to_amount("original_cents").alias("revenue_before"),
        cents_to_amount("revenue_cents").alias("revenue_after"),
        (col("revenue_cents") != col("original_cents")).alias("restated"),
    )


def _initialize_totals(shop: Shop, update: Update) -> None:
    completed_orders = shop.orders.select(
        "order_id", _revenue_month().alias("month")
    ).dropna()
    totals = (
        _line_deltas(shop.order_items, 1)
        .groupBy("order_id")
        .agg(*sum_columns(*_TOTALS))
    )
    order_totals = update.upsert(
        ORDER_TOTALS,
        totals.join(completed_orders, "order_id", "full").fillna(0, _TOTALS),
    )
    baseline_cols = {
        "original_lines": col("line_count"),
        "original_cents": col("revenue_cents"),
    }
    update.upsert(
        MONTHLY_REVENUE, _aggregate_by_month(order_totals, 1).withColumns(baseline_cols)
    )


def _apply_changes(shop: Shop, update: Update) -> DataFrame:
    """Upsert the batch's changes and return the resulting monthly deltas."""

    def upsert_changes(table: Table) -> DataFrame:
        changes = effective_changes(
            latest_changes(shop.staged(table), table),
            _CHANGE_TABLES[table],
            update.before,
        )
        return update.upsert(_CHANGE_TABLES[table], changes)

    order_changes, item_changes = parallel_map(
        shop.spark, upsert_changes, [ORDERS, ORDER_ITEMS]
    )
    month_updates = order_changes.select(
        "order_id", _revenue_month().alias("month"), lit(True).alias("is_new")
    )
    item_deltas = _line_deltas(item_changes, 1).union(
        _line_deltas(_get_previous_lines(shop, update.before, item_changes), -1)
    )
    changes = materialize(
        month_updates.unionByName(item_deltas, allowMissingColumns=True)
    )

    old_totals = update.before.lookup(
        ORDER_TOTALS, broadcast_if_small(changes.select("order_id"), changes.count())
    )
    merged = (
        changes.unionByName(old_totals.withColumn("is_new", lit(False)))
        .groupBy("order_id")
        .agg(max_by("month", "is_new").alias("month"), *sum_columns(*_TOTALS))
    )
    new_totals = update.upsert(ORDER_TOTALS, merged.fillna(0, _TOTALS))
    return _aggregate_by_month(new_totals, 1).union(_aggregate_by_month(old_totals, -1))


def _get_previous_lines(shop: Shop, store: TableStore, changes: DataFrame) -> DataFrame:
    """Return the previous values of the changed items. Scans the stored items once, and only if any changed."""
    if not (change_count := changes.count()):
        return changes
    changed_ids = broadcast_if_small(changes.select("item_id"), change_count)
    stored = shop.order_items.filter(build_range_filter(changes, "item_id")).join(
        changed_ids, "item_id", "left_semi"
    )
    return upsert_rows(
        stored,
        read_changed_rows(store, _CHANGE_TABLES[ORDER_ITEMS], changes),
        ["item_id"],
    )


def _revenue_month() -> Column:
    return when(col("status") == COMPLETED, month_number("order_date"))


def _line_deltas(items: DataFrame, sign: int) -> DataFrame:
    return items.select(
        "order_id",
        lit(sign).alias("line_count"),
        (sign * line_cents()).alias("revenue_cents"),
    )


def _aggregate_by_month(order_totals: DataFrame, sign: int) -> DataFrame:
    return (
        order_totals.filter(col("month").isNotNull() & (col("line_count") > 0))
        .groupBy("month")
        .agg(*((sign * F.sum(name)).alias(name) for name in _TOTALS))
        .withColumn("month", format_month_number("month"))
    )
