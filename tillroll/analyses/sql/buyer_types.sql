SELECT customer_id, segment, count(*) AS total_orders, if(count(*) = 1, 'one-time', 'repeat') AS buyer_type
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE status = 'completed' AND order_id IN (SELECT order_id FROM shop_order_items)
GROUP BY ALL
