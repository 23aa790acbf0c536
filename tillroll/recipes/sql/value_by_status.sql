SELECT status, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_price), 0)::DOUBLE AS ordered_value
FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
GROUP BY ALL
