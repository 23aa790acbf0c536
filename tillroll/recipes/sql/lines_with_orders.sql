SELECT item_id, order_id, order_date, status, (quantity * unit_price)::DOUBLE AS line_value
FROM shop_orders JOIN shop_order_items USING (order_id)
