WITH typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date >= '0001'
             THEN try_cast(order_date AS DATE) END AS order_date
    )
    FROM staged_orders
)
SELECT order_id, customer_id, order_date, status, shipping_country, changed_at
FROM (FROM shop_orders UNION ALL BY NAME FROM typed WHERE COLUMNS(*) IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
