-- Every row is spelled as a list of texts, key first, so that one statement can serve all five tables.
WITH stored_rows (table_name, fields) AS (
    SELECT 'customers', [customer_id::VARCHAR, name, email, country, segment, signup_date::VARCHAR] FROM shop_customers
    UNION ALL
    SELECT 'products', [product_id::VARCHAR, name, category, price::VARCHAR, cost::VARCHAR] FROM shop_products
    UNION ALL
    SELECT 'orders', [order_id::VARCHAR, customer_id::VARCHAR, status, shipping_country, order_date::VARCHAR]
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', [item_id, order_id, product_id, quantity]::VARCHAR[] || [unit_price::VARCHAR]
    FROM shop_order_items
    UNION ALL
    SELECT 'returns', [return_id::VARCHAR, order_id::VARCHAR, reason, return_date::VARCHAR] FROM shop_returns
),
raw_rows (table_name, change_id, changed_at, plain, days, amounts) AS (
    SELECT 'customers', change_id, changed_at, [customer_id::VARCHAR, name, email, country, segment], [signup_date], []
    FROM staged_customers
    UNION
    SELECT 'products', change_id, changed_at, [product_id::VARCHAR, name, category], [], [price, cost]
    FROM staged_products
    UNION
    SELECT 'orders', change_id, changed_at, [order_id::VARCHAR, customer_id::VARCHAR, status, shipping_country],
           [order_date], []
    FROM staged_orders
    UNION
    SELECT 'order_items', change_id, changed_at, [item_id, order_id, product_id, quantity]::VARCHAR[], [], [unit_price]
    FROM staged_order_items
    UNION
    SELECT 'returns', change_id, changed_at, [return_id::VARCHAR, order_id::VARCHAR, reason], [return_date], []
    FROM staged_returns
),
changes AS (
    SELECT *, plain || [
           CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND d >= '0001'
                THEN try_cast(d AS DATE) END::VARCHAR FOR d IN days
           ] || [try_cast(x::VARCHAR AS DECIMAL(12, 2))::VARCHAR FOR x IN amounts] AS fields
    FROM raw_rows
),
newest AS (
    SELECT table_name, fields[1] AS business_key, arg_max(fields, (changed_at, change_id)) AS later
    FROM changes
    WHERE list_count(fields) = len(fields)
    GROUP BY ALL
),
compared AS (
    SELECT *
    FROM (SELECT table_name, fields[1] AS business_key, fields AS earlier FROM stored_rows)
    FULL JOIN newest USING (table_name, business_key)
)
SELECT t.table_name,
       count(later) FILTER (earlier IS NULL) AS inserted,
       count(*) FILTER (earlier <> later) AS updated,
       count(*) FILTER (earlier = later) AS unchanged,
       (SELECT count(*) FROM changes c
        WHERE c.table_name = t.table_name AND list_count(fields) < len(fields)) AS rejected,
       count(business_key) AS rows_after
FROM (SELECT unnest(['customers', 'products', 'orders', 'order_items', 'returns']) AS table_name) t
LEFT JOIN compared USING (table_name)
GROUP BY t.table_name
