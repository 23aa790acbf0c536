WITH counted AS (
    SELECT 'staged_customers' AS table_name, count(*) AS rows_checked, count(COLUMNS(*)) FROM staged_customers
    UNION ALL BY NAME
    SELECT 'staged_products' AS table_name, count(*) AS rows_checked, count(COLUMNS(*)) FROM staged_products
    UNION ALL BY NAME
    SELECT 'staged_orders' AS table_name, count(*) AS rows_checked, count(COLUMNS(*)) FROM staged_orders
    UNION ALL BY NAME
    SELECT 'staged_order_items' AS table_name, count(*) AS rows_checked, count(COLUMNS(*)) FROM staged_order_items
    UNION ALL BY NAME
    SELECT 'staged_returns' AS table_name, count(*) AS rows_checked, count(COLUMNS(*)) FROM staged_returns
)
SELECT table_name, column_name, rows_checked - filled AS violations, rows_checked
FROM (
    UNPIVOT counted
    ON COLUMNS(* EXCLUDE (table_name, rows_checked, change_id, changed_at))
    INTO NAME column_name VALUE filled
)
