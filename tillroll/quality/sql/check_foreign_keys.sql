SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name,
       count(*) AS violations, count(DISTINCT customer_id) AS missing_keys
FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
UNION ALL
SELECT 'shop_order_items', 'order_id', count(*), count(DISTINCT order_id)
FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'shop_order_items', 'product_id', count(*), count(DISTINCT product_id)
FROM shop_order_items ANTI JOIN shop_products USING (product_id)
UNION ALL
SELECT 'shop_returns', 'order_id', count(*), count(DISTINCT order_id)
FROM shop_returns ANTI JOIN shop_orders USING (order_id)
