"""Incremental upserts of successive deliveries into individual tables.

Each row tracks the change that produced it, so a late-arriving older change cannot overwrite a newer one. The
stored table is copied once, during the initial load. Changed rows are partitioned separately from that copy, so
later deliveries read only those rows and write only their own changes.

The ``output`` can be used as the ``source`` of any other job. Missing tables fall back to the initial load's source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.operators.groups import upsert_rows
from tillroll.operators.sieve import build_key_splitter
from tillroll.plans.changes import filter_newer_changes, latest_changes
from tillroll.schema import (
    BOOLEAN,
    TIMESTAMP,
    INTEGER,
    ORDER_ITEMS,
    ORDERS,
    Table,
    columns,
)
from tillroll.sources.keyed import KeyedTable, TableStore
from tillroll.sources.pruning import build_range_filter
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, Source, open_shop

TOUCHED = "touched"


def make_tracked_table(
    table: Table, name: str | None = None, *partition_flags: str
) -> KeyedTable:
    """Define a keyed table with nullable change-tracking columns, partitioned by ``TOUCHED`` and ``partition_flags``."""
    partition_flags = (TOUCHED, *partition_flags)
    schema = columns(
        **table.types,
        changed_at=TIMESTAMP,
        change_id=INTEGER,
        **dict.fromkeys(partition_flags, BOOLEAN)
    )
    return KeyedTable(
        name or table.stored_name, schema, (table.key,), partition_by=partition_flags
    )


def read_tracked_rows(shop: Shop, table: Table) -> DataFrame:
    """Read a stored table in the ``make_tracked_table`` schema, with the change metadata from earlier loads."""
    return _with_applied_changes(
        shop.stored(table), shop.applied_changes(table), table.key
    )


def _with_applied_changes(
    df: DataFrame, applied: DataFrame | None, key: str
) -> DataFrame:
    if applied is None:
        df = df.withColumns(
            {
                "changed_at": lit(None).cast(TIMESTAMP),
                "change_id": lit(None).cast(INTEGER),
            }
        )
    else:
        df = df.join(applied, key, "left")
    return df.withColumn(TOUCHED, col("change_id").isNotNull())


def read_changed_rows(
    store: TableStore, target: KeyedTable, keys: DataFrame
) -> DataFrame:
    """Look up the current rows for the ``keys`` that have had a change applied. No other rows are read."""
    if not store.holds(target):
        return store.read(target, with_waiting=True)
    return store.lookup(
        target,
        keys.select(*target.key),
        col(TOUCHED) & build_range_filter(keys, target.key[0]),
    )


def effective_changes(
    changes: DataFrame, target: KeyedTable, store: TableStore
) -> DataFrame:
    """Filter out ``changes`` that the store has already applied or superseded. Expects one change per key."""
    if store.holds(target):
        changes = materialize(changes)
        changes = filter_newer_changes(
            changes, read_changed_rows(store, target, changes), target.key[0]
        )
    return changes.withColumn(TOUCHED, lit(True))


def upsert_orders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    delivery: Source | None = None,
) -> DataFrame:
    """Upsert new orders, status changes and corrections into ``output``.

    The staged rows are read from ``delivery``, which defaults to ``source``. The result is the same whether
    changes are late, duplicated or split across deliveries. Invalid changes are ignored. Returns all orders,
    with ``changed_at`` set on those that have had a change applied.
    """
    return _upsert(ORDERS, open_shop(spark, source), output, delivery)


def upsert_order_items(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    delivery: Source | None = None,
) -> DataFrame:
    """Upsert new and corrected order lines into ``output``, converting raw prices to exact cents.

    The staged rows are read from ``delivery``, which defaults to ``source``. A correction may move a line to
    another order. Returns all lines, with ``changed_at`` set on those that have had a change applied.
    """
    return _upsert(ORDER_ITEMS, open_shop(spark, source), output, delivery)


def _upsert(
    table: Table, shop: Shop, output: str | None, delivery: Source | None
) -> DataFrame:
    target = make_tracked_table(table)
    store = TableStore(shop.spark, output)
    staged = open_shop(shop.spark, delivery or shop).staged(table)
    with store.update([target], **({} if store.version else shop.as_base())) as update:
        changes = latest_changes(staged, table)
        if store.version:
            update.upsert(target, effective_changes(changes, target, store))
        else:
            update.load(target, _build_initial_rows(shop, table, changes))
    return store.read(target).select(*table.columns, "changed_at")


def _build_initial_rows(shop: Shop, table: Table, changes: DataFrame) -> DataFrame:
    """Return the equivalent of ``read_tracked_rows`` with the first delivery's ``changes`` applied.

    Only rows that may match a new or previously applied change are joined.
    """
    applied = shop.applied_changes(table)
    key = table.key
    changes = materialize(filter_newer_changes(changes, applied, key)).withColumn(
        TOUCHED, lit(True)
    )
    changed_keys = (
        changes if applied is None else changes.select(key).union(applied.select(key))
    )
    affected, unaffected = build_key_splitter(changed_keys, key)(shop.stored(table))
    merged = upsert_rows(_with_applied_changes(affected, applied, key), changes, [key])
    return _with_applied_changes(unaffected, None, key).unionByName(merged)
