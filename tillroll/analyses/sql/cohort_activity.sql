WITH purchases AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM shop_orders
    WHERE status = 'completed' AND order_date IS NOT NULL
)
SELECT strftime(first_date, '%Y-%m') AS cohort_month, strftime(order_date, '%Y-%m') AS order_month,
       count(DISTINCT customer_id) AS active_customers
FROM purchases
WHERE first_date BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
GROUP BY ALL
