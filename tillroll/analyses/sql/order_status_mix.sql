WITH totals AS (SELECT order_id, sum(quantity * unit_price) AS worth FROM shop_order_items GROUP BY ALL)
SELECT strftime(order_date, '%Y-%m') AS month, shipping_country AS country,
       count(*) FILTER (status = 'completed') AS completed_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (status = 'processing') AS processing_orders,
       count(*) FILTER (status NOT IN ('completed', 'cancelled', 'processing')) AS other_orders,
       coalesce(sum(worth) FILTER (status = 'cancelled'), 0)::DOUBLE AS cancelled_value,
       coalesce(sum(worth) FILTER (status = 'processing'), 0)::DOUBLE AS processing_value,
       avg((status = 'completed')::INT) AS completion_rate
FROM shop_orders LEFT JOIN totals USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
