SELECT product_id, category, sum(quantity * (unit_price - cost))::DOUBLE AS profit
FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
WHERE status = 'completed'
GROUP BY ALL
ORDER BY profit DESC, product_id
