SELECT category, count(DISTINCT order_id) AS returned_orders
FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
WHERE order_id IN (SELECT order_id FROM shop_returns)
GROUP BY ALL
