WITH dates (table_name, change_id, column_name, raw) AS (
    SELECT 'staged_customers', change_id, 'signup_date', signup_date FROM staged_customers
    UNION SELECT 'staged_orders', change_id, 'order_date', order_date FROM staged_orders
    UNION SELECT 'staged_returns', change_id, 'return_date', return_date FROM staged_returns
),
amounts (table_name, change_id, column_name, raw) AS (
    SELECT 'staged_products', change_id, 'price', price FROM staged_products
    UNION SELECT 'staged_products', change_id, 'cost', cost FROM staged_products
    UNION SELECT 'staged_order_items', change_id, 'unit_price', unit_price FROM staged_order_items
)
SELECT table_name, change_id, column_name, 'bad_date' AS fault, raw AS raw_text
FROM dates
WHERE raw IS NOT NULL AND
      CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND raw >= '0001'
           THEN try_cast(raw AS DATE) END IS NULL
UNION ALL
SELECT table_name, change_id, column_name, 'bad_amount', NULL
FROM amounts
WHERE NOT isfinite(raw) OR abs(raw) >= 9999999999.995::DOUBLE
