"""Load live orders, lines and returns into tables that the reports can read."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when
from pyspark.sql.types import StructType

from tillroll.functions.money import cents_to_amount, line_cents
from tillroll.loading.upserts import (
    TOUCHED,
    effective_changes,
    read_changed_rows,
    make_tracked_table,
    read_tracked_rows,
)
from tillroll.operators.groups import latest_per_key, upsert_rows
from tillroll.operators.joins import join_parent
from tillroll.plans.changes import conform_to_schema, validation_errors
from tillroll.schema import (
    ORDER_FEED,
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    ORDERS,
    CHANGE_ORDER_COLUMNS,
    RETURNS,
    SCHEMAS,
    TEXT,
    Table,
)
from tillroll.sources.keyed import WAITING, KeyedTable, Update
from tillroll.sources.pruning import build_range_filter
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, process_feeds
from tillroll.threads import parallel_map

FEEDS = {ORDERS: ORDER_FEED, ORDER_ITEMS: ORDER_ITEM_FEED, RETURNS: RETURNS.staged_name}
CHILD_TABLES = (ORDER_ITEMS, RETURNS)
LOADED_TABLES = {ORDERS: make_tracked_table(ORDERS)} | {
    table: make_tracked_table(table, table.stored_name, WAITING)
    for table in CHILD_TABLES
}
REJECTED_TABLES = {
    table: KeyedTable(
        f"rejected_{table.name}",
        StructType([*SCHEMAS[feed]]).add("faults", TEXT),
        key=(SCHEMAS[feed].names[0],),
        append_only=True,
    )
    for table, feed in FEEDS.items()
}


def stream_shop_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load live orders, lines and returns into copies of the stored tables, parent orders first.

    The latest valid record per key is upserted; invalid records go to ``rejected_<table>`` with their
    validation errors. Orphaned lines and returns are flagged as waiting and hidden from readers until their
    order arrives. ``output`` can be used as the source of any report. Returns one row per loaded or
    still-missing order, with its line and return totals.
    """
    shop = open_shop(spark, source)
    store = process_feeds(
        shop,
        output,
        pace,
        feeds=list(FEEDS.values()),
        tables=[*LOADED_TABLES.values(), *REJECTED_TABLES.values()],
        start=partial(_copy_stored_tables, shop),
        apply=_load_batch,
    )
    orders, lines, returns = (
        store.read(LOADED_TABLES[table], with_waiting=True) for table in FEEDS
    )
    line_totals = lines.groupBy("order_id").agg(
        count("*").alias("line_count"), F.sum(line_cents()).alias("cents")
    )
    return (
        orders.join(line_totals, "order_id", "full")
        .join(
            returns.groupBy("order_id").agg(count("*").alias("return_count")),
            "order_id",
            "full",
        )
        .fillna(0, ["line_count", "cents", "return_count"])
        .select(
            "order_id",
            col(TOUCHED).isNull().alias("waiting"),
            *ORDERS.columns[1:],
            "line_count",
            cents_to_amount("cents").alias("order_value"),
            "return_count",
        )
    )


def _copy_stored_tables(shop: Shop, update: Update) -> None:
    def copy_table(table: Table) -> None:
        rows = read_tracked_rows(shop, table)
        update.upsert(
            LOADED_TABLES[table],
            _with_waiting_flag(rows, shop.orders) if table in CHILD_TABLES else rows,
        )

    parallel_map(shop.spark, copy_table, FEEDS)


def _load_batch(
    update: Update, messages: DataFrame, lines: DataFrame, returns: DataFrame
) -> None:
    def to_change_records(
        df: DataFrame, table: Table, *ordering_cols: str
    ) -> DataFrame:
        return df.select(
            *table.columns,
            *(
                col(source_col).alias(target_col)
                for source_col, target_col in zip(ordering_cols, CHANGE_ORDER_COLUMNS)
            ),
        )

    order_changes = to_change_records(messages, ORDERS, "event_time", "message_id")
    # Per table: (raw rows, validation error expression, typed change records).
    inputs_by_table = {
        ORDERS: (
            messages,
            _missing_value_errors("event_time", *ORDERS.columns),
            order_changes,
        ),
        ORDER_ITEMS: (
            lines,
            _missing_value_errors(*ORDER_ITEMS.columns),
            to_change_records(lines, ORDER_ITEMS, "received_at", "item_id"),
        ),
        RETURNS: (
            returns,
            validation_errors(RETURNS),
            conform_to_schema(returns, RETURNS),
        ),
    }

    def validate_and_deduplicate(table: Table) -> DataFrame:
        raw_rows, errors, typed_changes = inputs_by_table[table]
        update.insert_new(
            REJECTED_TABLES[table],
            raw_rows.withColumn("faults", errors).filter(col("faults") != ""),
        )
        return effective_changes(
            latest_per_key(typed_changes.dropna(), [table.key], CHANGE_ORDER_COLUMNS),
            LOADED_TABLES[table],
            update.before,
        )

    changes = dict(
        zip(FEEDS, parallel_map(messages.sparkSession, validate_and_deduplicate, FEEDS))
    )
    upserted_order_ids = update.upsert(LOADED_TABLES[ORDERS], changes[ORDERS]).select(
        "order_id"
    )
    parallel_map(
        messages.sparkSession,
        lambda table: _upsert_child_rows(
            update, table, changes[table], upserted_order_ids
        ),
        CHILD_TABLES,
    )


def _upsert_child_rows(
    update: Update, table: Table, changes: DataFrame, upserted_order_ids: DataFrame
) -> None:
    """Upsert changed rows and waiting rows whose parent order just arrived, recomputing their waiting flag."""
    target = LOADED_TABLES[table]
    store = update.before
    candidate_keys = store.keys_ever(
        target, col(WAITING) & build_range_filter(upserted_order_ids, "order_id")
    )
    waiting_rows = read_changed_rows(store, target, candidate_keys).filter(WAITING)
    matched_rows = join_parent(
        waiting_rows, upserted_order_ids, "order_id", "left_semi"
    )
    rows = materialize(upsert_rows(matched_rows.drop(WAITING), changes, target.key))
    known_order_ids = store.keys_ever(
        LOADED_TABLES[ORDERS], build_range_filter(rows, "order_id")
    ).union(upserted_order_ids)
    update.upsert(target, _with_waiting_flag(rows, known_order_ids.distinct()))


def _with_waiting_flag(child_rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Flag rows with no parent in ``orders`` as waiting, and mark them as touched so that lookups find them."""
    flagged_rows = join_parent(
        child_rows,
        orders.select("order_id", lit(False).alias(WAITING)),
        "order_id",
        "left",
    )
    return flagged_rows.fillna({WAITING: True}).withColumn(
        TOUCHED, col(TOUCHED) | col(WAITING)
    )


def _missing_value_errors(*required_cols: str) -> Column:
    return concat_ws(
        "; ",
        *(when(col(name).isNull(), f"{name}: missing_value") for name in required_cols),
    )
