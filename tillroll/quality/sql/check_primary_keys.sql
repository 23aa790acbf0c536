WITH keys (table_name, column_name, copies) AS (
    SELECT 'staged_customers', 'customer_id', map_values(histogram(customer_id)) FROM staged_customers
    UNION ALL SELECT 'staged_products', 'product_id', map_values(histogram(product_id)) FROM staged_products
    UNION ALL SELECT 'staged_orders', 'order_id', map_values(histogram(order_id)) FROM staged_orders
    UNION ALL SELECT 'staged_order_items', 'item_id', map_values(histogram(item_id)) FROM staged_order_items
    UNION ALL SELECT 'staged_returns', 'return_id', map_values(histogram(return_id)) FROM staged_returns
)
SELECT table_name, column_name,
       coalesce(len([n FOR n IN copies IF n > 1]), 0) AS violations,
       coalesce(list_sum(copies) - len(copies), 0)::BIGINT AS surplus_rows
FROM keys
