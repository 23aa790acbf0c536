"""Jobs that build and update tables. Each job commits its output atomically and is idempotent."""

from tillroll.loading.generate import (
    generate_customers,
    generate_order_items,
    generate_orders,
    generate_products,
    generate_returns,
    generate_shop_dataset,
    write_synthetic_shop,
)
from tillroll.loading.history import customer_history, margin_at_historical_cost
from tillroll.loading.refresh import refresh_monthly_revenue
from tillroll.loading.repair import repair_shop_tables
from tillroll.loading.retention import expire_versions, load_deliveries
from tillroll.loading.tables import (
    conform_schema,
    merge_staged_changes,
    rebuild_shop_tables,
    scan_table,
    write_tables,
)
from tillroll.loading.upserts import upsert_order_items, upsert_orders

__all__ = [
    "scan_table",
    "conform_schema",
    "write_tables",
    "rebuild_shop_tables",
    "merge_staged_changes",
    "repair_shop_tables",
    "load_deliveries",
    "expire_versions",
    "upsert_orders",
    "upsert_order_items",
    "refresh_monthly_revenue",
    "customer_history",
    "margin_at_historical_cost",
    "write_synthetic_shop",
    "generate_shop_dataset",
    "generate_products",
    "generate_customers",
    "generate_orders",
    "generate_order_items",
    "generate_returns",
]
