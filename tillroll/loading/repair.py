"""Write a repaired copy of the five tables that satisfies the data model's unenforced constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, min_by, struct, when

from tillroll.loading.tables import SHOP_TABLES, copy_applied_changes
from tillroll.operators.groups import union_all
from tillroll.operators.joins import join_parent
from tillroll.quality.stored import check_foreign_keys, match_canonical_label
from tillroll.schema import (
    CUSTOMERS,
    CATEGORICAL_COLUMNS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RETURNS,
    TABLES,
    TEXT,
    Table,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.sources.versions import Version, new_version
from tillroll.threads import parallel_map

REPAIR_LOG = "repair_log"


def repair_shop_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Copy the five tables with normalized labels, valid foreign keys and at most one return per order.

    A row is removed for the first reason that applies: ``unknown_customer``, ``unknown_order``,
    ``order_removed``, ``unknown_product``, or ``extra_return`` for all but an order's earliest return. Removed
    rows are written in full to ``removed_<table>``. In the remaining rows, labels that differ from a canonical
    label only in leading or trailing spaces and ASCII case are normalized and logged as ``relabelled``. Returns
    one row per repair, also saved as ``repair_log``.
    """
    shop = open_shop(spark, source)
    flagged_dfs = _with_repair_actions(shop)
    with new_version(spark, output, SHOP_TABLES) as version:

        def write_table(table: Table) -> DataFrame:
            copy_applied_changes(shop, table, version)
            return _write_repaired(table, flagged_dfs[table], version)

        repair_log = union_all(parallel_map(spark, write_table, TABLES))
        if (
            violations := check_foreign_keys(spark, version.folder)
            .filter(col("violations") > 0)
            .collect()
        ):
            raise RuntimeError(
                f"References still point to no row, so nothing was committed: {violations}"
            )
        return version.write(REPAIR_LOG, repair_log)


def _with_repair_actions(shop: Shop) -> dict[Table, DataFrame]:
    """Return each table with an ``action`` column holding the removal reason, or null if the row is kept."""

    def flag_orphans(
        df: DataFrame, parents: DataFrame, key: str, action: str
    ) -> DataFrame:
        joined = join_parent(df, parents.withColumn("known", lit(True)), key, "left")
        return joined.withColumn(
            "action", coalesce("action", when(col("known").isNull(), action))
        ).drop("known")

    def flag_invalid_order_refs(df: DataFrame) -> DataFrame:
        actions = orders.select(
            "order_id",
            when(col("action").isNotNull(), "order_removed").alias("inherited"),
        )
        flagged = flag_orphans(df, actions, "order_id", "unknown_order")
        return flagged.withColumn("action", coalesce("action", "inherited")).drop(
            "inherited"
        )

    dfs = {
        table: shop.stored(table).withColumn("action", lit(None).cast(TEXT))
        for table in TABLES
    }
    customer_ids, product_ids = (
        shop.stored(table).select(table.key) for table in (CUSTOMERS, PRODUCTS)
    )
    orders = materialize(
        flag_orphans(dfs[ORDERS], customer_ids, "customer_id", "unknown_customer")
    )
    items = flag_orphans(
        flag_invalid_order_refs(dfs[ORDER_ITEMS]),
        product_ids,
        "product_id",
        "unknown_product",
    )

    first_return_id = min_by(
        "return_id", struct(isnull("return_date"), "return_date", "return_id")
    )
    first_returns = shop.returns.groupBy("order_id").agg(first_return_id.alias("first"))
    extra_return_action = when(col("return_id") != col("first"), "extra_return")
    returns = join_parent(
        flag_invalid_order_refs(dfs[RETURNS]), first_returns, "order_id"
    )
    returns = returns.withColumn("action", coalesce("action", extra_return_action))
    items, returns = parallel_map(shop.spark, materialize, [items, returns])
    return dfs | {ORDERS: orders, ORDER_ITEMS: items, RETURNS: returns}


def _write_repaired(table: Table, df: DataFrame, version: Version) -> DataFrame:
    """Write the valid and removed rows separately, and return the table's repair log entries."""
    null_str = lit(None).cast(TEXT)

    def build_log(
        repaired_df: DataFrame,
        action: Column,
        column=null_str,
        old=null_str,
        new=null_str,
    ) -> DataFrame:
        log_df = repaired_df.select(
            lit(table.stored_name), table.key, column, action, old, new
        )
        return log_df.toDF(
            "table_name", "row_id", "column_name", "action", "old_label", "new_label"
        )

    valid_df = df.filter(col("action").isNull()).select(*table.columns)
    labels_by_col = CATEGORICAL_COLUMNS.get(table, {})
    normalized = {
        name: coalesce(match_canonical_label(name, labels), name)
        for name, labels in labels_by_col.items()
    }
    version.write(table.stored_name, valid_df.withColumns(normalized))
    removed_df = version.write(
        f"removed_{table.name}",
        df.dropna(subset="action").select(*table.columns, "action"),
    )
    relabel_logs = [
        build_log(
            valid_df.filter(col(name) != new),
            lit("relabelled"),
            lit(name),
            col(name),
            new,
        )
        for name, new in normalized.items()
    ]
    return union_all([build_log(removed_df, col("action")), *relabel_logs])
