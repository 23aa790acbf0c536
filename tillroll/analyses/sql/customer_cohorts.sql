WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month
    FROM shop_orders
    WHERE status = 'completed' AND order_date IS NOT NULL
),
runs AS (
    SELECT *, month - to_months(row_number() OVER (PARTITION BY customer_id ORDER BY month)::INT) AS run FROM months
),
sized AS (SELECT *, count(*) OVER (PARTITION BY customer_id, run) AS streak FROM runs)
SELECT customer_id, strftime(min(month), '%Y-%m') AS cohort_month, strftime(max(month), '%Y-%m') AS last_month,
       count(*) AS active_months, max(streak) AS longest_streak
FROM sized
GROUP BY ALL
