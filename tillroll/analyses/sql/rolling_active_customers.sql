WITH buying AS (
    SELECT DISTINCT customer_id, order_date FROM shop_orders WHERE status = 'completed' AND order_date IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM buying
)
SELECT day,
       count(DISTINCT customer_id) FILTER (order_date = day) AS active_1d,
       count(DISTINCT customer_id) FILTER (order_date > day - 30) AS active_30d,
       count(DISTINCT customer_id) FILTER (order_date > day - 90) AS active_90d,
       count(DISTINCT customer_id) AS active_365d
FROM calendar LEFT JOIN buying ON order_date BETWEEN day - 364 AND day
GROUP BY day
