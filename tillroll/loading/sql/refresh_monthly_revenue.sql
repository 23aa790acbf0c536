WITH typed_orders AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date >= '0001'
             THEN try_cast(order_date AS DATE) END AS order_date
    )
    FROM staged_orders
),
typed_lines AS (
    SELECT * REPLACE (try_cast(unit_price::VARCHAR AS DECIMAL(12, 2)) AS unit_price) FROM staged_order_items
),
new_orders AS (
    FROM (FROM shop_orders UNION ALL BY NAME FROM typed_orders WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
new_lines AS (
    FROM (FROM shop_order_items UNION ALL BY NAME FROM typed_lines WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
),
sides AS (
    SELECT order_date, status, quantity * unit_price AS earlier, 0 AS later
    FROM shop_orders JOIN shop_order_items USING (order_id)
    UNION ALL
    SELECT order_date, status, 0, quantity * unit_price FROM new_orders JOIN new_lines USING (order_id)
)
SELECT strftime(order_date, '%Y-%m') AS month, sum(earlier)::DOUBLE AS revenue_before,
       sum(later)::DOUBLE AS revenue_after, sum(earlier) <> sum(later) AS restated
FROM sides
WHERE status = 'completed' AND order_date IS NOT NULL
GROUP BY ALL
