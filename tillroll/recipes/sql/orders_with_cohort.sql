SELECT order_id, customer_id, order_date,
       strftime(min(order_date) OVER (PARTITION BY customer_id), '%Y-%m') AS cohort_month
FROM shop_orders
WHERE status = 'completed' AND order_date IS NOT NULL
