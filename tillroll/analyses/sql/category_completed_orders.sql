SELECT category, count(DISTINCT order_id) AS completed_orders
FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
WHERE status = 'completed'
GROUP BY ALL
