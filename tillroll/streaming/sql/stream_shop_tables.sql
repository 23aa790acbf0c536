WITH current_orders AS (
    FROM (FROM shop_orders UNION ALL BY NAME FROM order_feed WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC NULLS LAST, message_id DESC) = 1
),
current_lines AS (
    FROM (
        FROM shop_order_items
        UNION ALL BY NAME
        FROM (SELECT * EXCLUDE (event_time) FROM order_item_feed) WHERE COLUMNS(*) IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY received_at NULLS LAST) = 1
),
typed_returns AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND return_date >= '0001'
             THEN try_cast(return_date AS DATE) END AS return_date
    )
    FROM staged_returns
),
current_returns AS (
    FROM (FROM shop_returns UNION ALL BY NAME FROM typed_returns WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT order_id, status IS NULL AS waiting, customer_id, order_date, status, shipping_country,
       coalesce(line_count, 0) AS line_count, coalesce(worth, 0)::DOUBLE AS order_value,
       coalesce(return_count, 0) AS return_count
FROM current_orders
FULL JOIN (SELECT order_id, count(*) AS line_count, sum(quantity * unit_price) AS worth FROM current_lines GROUP BY 1)
    USING (order_id)
FULL JOIN (SELECT order_id, count(*) AS return_count FROM current_returns GROUP BY 1) USING (order_id)
