SELECT order_id, shipping_country AS country, segment, count(*) AS line_items,
       sum(quantity)::BIGINT AS total_units, sum(quantity * unit_price)::DOUBLE AS order_value
FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_customers USING (customer_id)
WHERE status = 'completed'
GROUP BY ALL
