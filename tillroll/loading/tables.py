"""Jobs that load all five tables together. Their ``output`` can be used as the ``source`` of any other job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, struct

from tillroll.operators.groups import upsert_rows, union_all
from tillroll.operators.sieve import build_key_splitter
from tillroll.plans.changes import (
    conform_to_schema,
    filter_newer_changes,
    latest_changes,
    rejected_changes,
)
from tillroll.quality.stored import table_row_counts
from tillroll.schema import CHANGE_ORDER_COLUMNS, TABLES, Table, get_table
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.sources.versions import Version, new_version
from tillroll.threads import parallel_map

SHOP_TABLES = "shop tables"
LOAD_REPORT = "load_report"


def scan_table(spark: SparkSession, source: Source, table: str = "orders") -> DataFrame:
    """Read one of the five stored tables with its declared schema."""
    return open_shop(spark, source).stored(get_table(table))


def conform_schema(
    spark: SparkSession, source: Source, table: str = "order_items"
) -> DataFrame:
    """Preview a staged table's changes cast to the declared schema. Values that cannot be cast become null."""
    table_def = get_table(table)
    return conform_to_schema(
        open_shop(spark, source).staged(table_def), table_def
    ).distinct()


def write_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Bulk load the five stored tables into ``output``, replacing its contents, and return the row counts."""
    with new_version(spark, output, SHOP_TABLES) as version:
        return table_row_counts(spark, write_shop(open_shop(spark, source), version))


def write_shop(shop: Shop, version: Version) -> Shop:
    """Write a shop's five tables with their declared types, and return a ``Shop`` that reads the written copy."""

    def write_table(table: Table) -> None:
        typed_columns = [
            col(name).cast(data_type) for name, data_type in table.types.items()
        ]
        version.write(table.stored_name, shop.stored(table).select(*typed_columns))
        copy_applied_changes(shop, table, version)

    parallel_map(shop.spark, write_table, TABLES)
    return Shop(shop.spark, version.folder)


def copy_applied_changes(shop: Shop, table: Table, version: Version) -> None:
    """Copy the table's change-tracking metadata, if any, to ``version``."""
    if (applied := shop.applied_changes(table)) is not None:
        version.write(table.applied_name, applied)


def rebuild_shop_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rebuild the five tables from the staged rows alone, enforcing types, keys and required values.

    The latest valid change is loaded for each key. Invalid changes are quarantined in ``rejected_<table>`` with
    their validation errors. Returns each table's counts of repeated, rejected, superseded and loaded rows, and
    saves them as ``load_report``.
    """
    shop = open_shop(spark, source)
    with new_version(spark, output, SHOP_TABLES) as version:
        counts = parallel_map(
            spark,
            lambda table: _rebuild_table(table, shop.staged(table), version),
            TABLES,
        )
        return version.write(LOAD_REPORT, union_all(counts))


def _rebuild_table(table: Table, staged: DataFrame, version: Version) -> DataFrame:
    changes = materialize(latest_changes(staged, table))
    loaded = version.write(table.stored_name, changes.select(*table.columns))
    version.write(table.applied_name, changes.select(table.key, *CHANGE_ORDER_COLUMNS))
    rejected = _quarantine_rejected(table, staged, version)
    counts = staged.agg(
        count("*").alias("rows_read"), count_distinct("change_id").alias("changes")
    )
    return counts.withColumns(
        {
            "rows_rejected": _count_subquery(rejected),
            "rows_loaded": _count_subquery(loaded),
        }
    ).select(
        lit(table.name).alias("table_name"),
        "rows_read",
        (col("rows_read") - col("changes")).alias("rows_repeated"),
        "rows_rejected",
        (col("changes") - col("rows_rejected") - col("rows_loaded")).alias(
            "rows_superseded"
        ),
        "rows_loaded",
    )


def merge_staged_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    delivery: Source | None = None,
) -> DataFrame:
    """Upsert a delivery of new and corrected rows into all five stored tables, and report what changed.

    The staged tables are read from ``delivery``, which defaults to ``source``. The latest valid change for each
    key is upserted; invalid changes are quarantined in ``rejected_<table>`` with their validation errors. The
    inputs are not modified. The returned counts are also saved as ``load_report``.

    The last change applied to each key is saved alongside the tables, so deliveries may arrive out of order: a
    change that is not newer than the applied one leaves its row ``unchanged``.
    """
    shop = open_shop(spark, source)
    delivery_shop = shop if delivery is None else open_shop(spark, delivery)
    with new_version(spark, output, SHOP_TABLES) as version:

        def merge_table(table: Table) -> DataFrame:
            return _merge_changes(table, shop, delivery_shop.staged(table), version)

        return version.write(
            LOAD_REPORT, union_all(parallel_map(spark, merge_table, TABLES))
        )


def _merge_changes(
    table: Table, shop: Shop, staged: DataFrame, version: Version
) -> DataFrame:
    """Merge staged changes into one table and return its load report row.

    Only stored rows that may match a change are joined. The rest are copied without a shuffle.
    """
    stored = shop.stored(table)
    applied = shop.applied_changes(table)
    key = table.key
    incoming = materialize(latest_changes(staged, table))
    changes = (
        incoming
        if applied is None
        else materialize(filter_newer_changes(incoming, applied, key))
    )
    affected, unaffected = build_key_splitter(changes, key)(stored)
    row_struct = struct(*table.columns)
    new_row = col("_new")
    compared = affected.join(changes.select(key, row_struct.alias("_new")), key, "left")
    compared = materialize(
        compared.withColumns(
            {"_replaced": new_row.isNotNull(), "_updated": row_struct != new_row}
        ).drop("_new")
    )
    retained = unaffected.unionByName(
        compared.filter(~col("_replaced")).select(*stored.columns)
    )
    merged = retained.unionByName(
        changes.select(*table.columns), allowMissingColumns=True
    )
    merged = version.write(table.stored_name, merged)
    newly_applied = changes.select(key, *CHANGE_ORDER_COLUMNS)
    version.write(
        table.applied_name,
        (
            newly_applied
            if applied is None
            else upsert_rows(applied, newly_applied, [key])
        ),
    )
    rejected = _quarantine_rejected(table, staged, version)

    counts = compared.agg(
        count_if("_replaced").alias("replaced"), count_if("_updated").alias("updated")
    )
    return counts.withColumn(
        "inserted", _count_subquery(changes) - col("replaced")
    ).select(
        lit(table.name).alias("table_name"),
        "inserted",
        "updated",
        (_count_subquery(incoming) - col("inserted") - col("updated")).alias(
            "unchanged"
        ),
        _count_subquery(rejected).alias("rejected"),
        _count_subquery(merged).alias("rows_after"),
    )


def _quarantine_rejected(
    table: Table, staged: DataFrame, version: Version
) -> DataFrame:
    return version.write(f"rejected_{table.name}", rejected_changes(staged, table))


def _count_subquery(df: DataFrame) -> Column:
    return df.select(count("*")).scalar()
