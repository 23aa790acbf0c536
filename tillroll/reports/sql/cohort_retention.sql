WITH purchases AS (
    SELECT customer_id,
           strftime(min(order_date) OVER (PARTITION BY customer_id), '%Y-%m') AS cohort_month,
           strftime(order_date, '%Y-%m') AS order_month
    FROM shop_orders
    WHERE status = 'completed' AND order_date IS NOT NULL
),
sized AS (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size FROM purchases)
SELECT cohort_month, cohort_size, order_month,
       count(DISTINCT customer_id) AS active_customers,
       round(1000 * active_customers / cohort_size) / 10 AS retention_pct
FROM sized
WHERE cohort_month BETWEEN '2022-01' AND '2022-06'
GROUP BY cohort_month, cohort_size, order_month
ORDER BY cohort_month, order_month
