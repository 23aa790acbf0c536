SELECT
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date >= '0001'
         THEN try_cast(order_date AS DATE) END AS day,
    count(DISTINCT change_id) AS changes
FROM staged_orders
GROUP BY ALL
