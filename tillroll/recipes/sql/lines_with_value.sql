SELECT *, (quantity * unit_price)::DOUBLE AS line_value, quantity * unit_price < 0 AS is_credit FROM shop_order_items
