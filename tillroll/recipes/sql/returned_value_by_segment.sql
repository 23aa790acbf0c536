SELECT segment, category, sum(quantity * unit_price)::DOUBLE AS returned_value
FROM shop_orders
JOIN shop_customers USING (customer_id)
JOIN shop_order_items USING (order_id)
JOIN shop_products USING (product_id)
WHERE order_id IN (SELECT order_id FROM shop_returns)
GROUP BY ALL
