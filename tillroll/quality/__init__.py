"""Checks for constraints Parquet cannot enforce: types, primary keys, nullability, foreign keys and value domains."""

from tillroll.quality.duplicates import duplicate_orders
from tillroll.quality.staged import (
    check_column_types,
    check_not_null,
    check_primary_keys,
)
from tillroll.quality.stored import (
    check_foreign_keys,
    check_order_consistency,
    check_value_domains,
    table_row_counts,
)

__all__ = [
    "check_column_types",
    "check_primary_keys",
    "check_not_null",
    "check_foreign_keys",
    "check_value_domains",
    "check_order_consistency",
    "duplicate_orders",
    "table_row_counts",
]
