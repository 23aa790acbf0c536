WITH raw_rows (table_name, change_id, business_key, complete, day, amounts) AS (
    SELECT 'customers', change_id, customer_id, (name || email || country || segment) IS NOT NULL, signup_date, []
    FROM staged_customers
    UNION ALL
    SELECT 'products', change_id, product_id, (name || category) IS NOT NULL, '2000-01-01', [price, cost]
    FROM staged_products
    UNION ALL
    SELECT 'orders', change_id, order_id, (customer_id || status || shipping_country) IS NOT NULL, order_date, []
    FROM staged_orders
    UNION ALL
    SELECT 'order_items', change_id, item_id, (order_id || product_id || quantity) IS NOT NULL, '2000-01-01',
           [unit_price]
    FROM staged_order_items
    UNION ALL
    SELECT 'returns', change_id, return_id, (order_id || reason) IS NOT NULL, return_date, []
    FROM staged_returns
),
checked AS (
    SELECT *, complete AND business_key IS NOT NULL AND
           CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day >= '0001'
                THEN try_cast(day AS DATE) END IS NOT NULL AND
           len([x FOR x IN amounts IF try_cast(x::VARCHAR AS DECIMAL(12, 2)) IS NULL]) = 0 AS is_valid
    FROM raw_rows
)
SELECT table_name, count(change_id) AS rows_read,
       count(change_id) - count(DISTINCT change_id) AS rows_repeated,
       count(DISTINCT change_id) FILTER (NOT is_valid) AS rows_rejected,
       count(DISTINCT change_id) FILTER (is_valid) - count(DISTINCT business_key) FILTER (is_valid) AS rows_superseded,
       count(DISTINCT business_key) FILTER (is_valid) AS rows_loaded
FROM (SELECT unnest(['customers', 'products', 'orders', 'order_items', 'returns']) AS table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
