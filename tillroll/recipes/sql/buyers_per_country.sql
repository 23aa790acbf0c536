SELECT shipping_country AS country, count(DISTINCT customer_id) AS buyers
FROM shop_orders
WHERE status = 'completed'
GROUP BY ALL
