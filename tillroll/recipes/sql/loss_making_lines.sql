SELECT item_id, product_id, (quantity * unit_price)::DOUBLE AS revenue, (quantity * cost)::DOUBLE AS line_cost,
       (quantity * (unit_price - cost))::DOUBLE AS profit
FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
WHERE status = 'completed' AND profit < 0
