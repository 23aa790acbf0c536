SELECT category, status, count(*) AS line_count, sum(quantity * unit_price)::DOUBLE AS ordered_value
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
GROUP BY ALL
