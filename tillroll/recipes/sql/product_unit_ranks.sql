SELECT product_id, sum(quantity)::BIGINT AS units_sold, rank() OVER (ORDER BY sum(quantity) DESC) AS units_rank
FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
WHERE status = 'completed'
GROUP BY product_id
