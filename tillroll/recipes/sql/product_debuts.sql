SELECT product_id, min(order_date) AS first_sold, min(unit_price) AS lowest_price
FROM shop_orders JOIN shop_order_items USING (order_id)
WHERE status = 'completed'
GROUP BY ALL
