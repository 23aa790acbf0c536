"""Point-in-time history of customer countries and segments, and of product costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from tillroll.functions.money import cents_to_amount, line_cents, to_cents
from tillroll.operators.asof import asof_join
from tillroll.operators.groups import latest_per_key, upsert_rows, sum_columns
from tillroll.operators.windows import Lag, Lead, RowNumber, sliced_window
from tillroll.plans.changes import conform_to_schema, valid_changes
from tillroll.plans.products import catalogue, profit_cents
from tillroll.schema import (
    CUSTOMERS,
    TIMESTAMP,
    INTEGER,
    ORDER_ITEM_FEED,
    PRODUCTS,
    TEXT,
    columns,
)
from tillroll.sources.keyed import KeyedTable, TableStore
from tillroll.sources.shop import Source, open_shop

CUSTOMER_HISTORY = KeyedTable(
    "customer_history",
    columns(
        customer_id=INTEGER,
        version=INTEGER,
        country=TEXT,
        segment=TEXT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
    key=("customer_id", "version"),
)
# Keep every change: a no-op can become a new version once a late-arriving change is inserted before it.
CUSTOMER_CHANGES = KeyedTable(
    "customer_changes",
    columns(
        customer_id=INTEGER,
        change_id=INTEGER,
        valid_from=TIMESTAMP,
        country=TEXT,
        segment=TEXT,
    ),
    key=("customer_id", "change_id"),
    append_only=True,
)

_STATE = ["customer_id", "valid_from", "country", "segment"]


def customer_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of customer country and segment for point-in-time revenue attribution.

    The stored row is version 1, with a null ``valid_from``. Each valid change to the country or segment
    creates a new version; the current version has a null ``valid_to``. The history table in ``output`` is
    initialized from the stored customers. Each batch rebuilds the history of the affected customers, so
    late-arriving changes are ordered correctly.
    """
    shop = open_shop(spark, source)
    store = TableStore(spark, output)
    with store.update([CUSTOMER_HISTORY, CUSTOMER_CHANGES]) as update:
        incoming = valid_changes(shop.staged(CUSTOMERS), CUSTOMERS).withColumnRenamed(
            "changed_at", "valid_from"
        )
        new_changes = update.insert_new(CUSTOMER_CHANGES, incoming)
        affected_ids = new_changes.select("customer_id").distinct()
        changes = new_changes.unionByName(store.lookup(CUSTOMER_CHANGES, affected_ids))
        if store.version:
            existing_versions = store.lookup(CUSTOMER_HISTORY, affected_ids)
            rebuilt_versions = _build_versions(
                existing_versions.filter(col("valid_from").isNull()), changes
            )
            update.upsert(
                CUSTOMER_HISTORY, rebuilt_versions, replacing=existing_versions
            )
        else:
            initial_versions = _initial_versions(shop.customers)
            rebuilt_versions = _build_versions(
                initial_versions.join(affected_ids, "customer_id", "left_semi"), changes
            )
            update.upsert(
                CUSTOMER_HISTORY,
                upsert_rows(initial_versions, rebuilt_versions, CUSTOMER_HISTORY.key),
            )
    return store.read(CUSTOMER_HISTORY)


def _initial_versions(customers: DataFrame) -> DataFrame:
    null_timestamp = lit(None).cast(TIMESTAMP)
    scd_cols = {
        "version": lit(1).cast(INTEGER),
        "valid_from": null_timestamp,
        "valid_to": null_timestamp,
    }
    return customers.withColumns(scd_cols).select(*CUSTOMER_HISTORY.schema.names)


def _build_versions(initial_versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Number each customer's versions chronologically from the initial one, dropping consecutive duplicates."""
    changes = latest_per_key(changes, ["customer_id", "valid_from"], ["change_id"])
    tracked_attributes = struct("country", "segment")
    states = sliced_window(
        initial_versions.select(*_STATE).unionByName(changes.select(*_STATE)),
        partition_by=["customer_id"],
        order_by=["valid_from"],
        labels_before=Lag(tracked_attributes),
    )
    return sliced_window(
        states.filter(~tracked_attributes.eqNullSafe(col("labels_before"))).drop(
            "labels_before"
        ),
        partition_by=["customer_id"],
        order_by=["valid_from"],
        version=RowNumber(),
        valid_to=Lead("valid_from"),
    )


def margin_at_historical_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute profit on the live order item feed at both the historical cost and the stored cost.

    The historical cost comes from the product's latest staged change at or before the item's event time, falling
    back to the stored cost. A change only needs a product id and a valid cost. Returns one row per stored product
    that has order items.
    """
    shop = open_shop(spark, source)
    items = (
        shop.table(ORDER_ITEM_FEED)
        .select(
            "item_id",
            "product_id",
            "event_time",
            "quantity",
            line_cents().alias("revenue_cents"),
        )
        .dropna()
        .distinct()
    )
    cost_changes = (
        conform_to_schema(shop.staged(PRODUCTS), PRODUCTS)
        .select(
            "product_id",
            "changed_at",
            "change_id",
            to_cents("cost").alias("changed_cost_cents"),
        )
        .dropna()
    )
    cost_history = latest_per_key(
        cost_changes, ["product_id", "changed_at"], ["change_id"]
    ).drop("change_id")
    units_at_stored_cost = when(
        col("changed_cost_cents").isNull(), col("quantity")
    ).otherwise(0)
    product_totals = (
        asof_join(items, cost_history, "product_id", "event_time", "changed_at")
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            *sum_columns("quantity", "revenue_cents"),
            F.sum(units_at_stored_cost).alias("units_at_stored_cost"),
            F.sum(col("quantity") * zeroifnull("changed_cost_cents")).alias(
                "later_cost_cents"
            ),
        )
    )
    return product_totals.join(catalogue(shop), "product_id").select(
        "product_id",
        "line_count",
        cents_to_amount("revenue_cents").alias("ordered_value"),
        cents_to_amount(profit_cents()).alias("stored_cost_profit"),
        cents_to_amount(
            profit_cents("units_at_stored_cost") - col("later_cost_cents")
        ).alias("historical_cost_profit"),
    )
