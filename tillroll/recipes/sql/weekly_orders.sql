SELECT *, lag(orders) OVER (ORDER BY week) AS orders_before
FROM (
    SELECT date_trunc('week', order_date)::DATE AS week, count(*) AS orders
    FROM shop_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
