SELECT item_id, order_id, customer_id, product_id, order_date, strftime(order_date, '%Y-%m') AS month,
       shipping_country, category, quantity,
       (quantity * unit_price)::DOUBLE AS revenue,
       (quantity * cost)::DOUBLE AS line_cost,
       (quantity * (unit_price - cost))::DOUBLE AS profit
FROM shop_orders JOIN shop_order_items USING (order_id) LEFT JOIN shop_products USING (product_id)
WHERE status = 'completed'
