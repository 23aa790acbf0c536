SELECT customer_id, count(*) AS return_count
FROM shop_returns JOIN shop_orders USING (order_id)
GROUP BY ALL
HAVING count(*) >= 3
