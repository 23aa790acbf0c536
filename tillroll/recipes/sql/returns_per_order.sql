SELECT order_id, count(return_id) AS return_count
FROM shop_orders LEFT JOIN shop_returns USING (order_id)
WHERE status = 'completed'
GROUP BY ALL
