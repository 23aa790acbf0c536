SELECT DISTINCT item_id, order_id, product_id, quantity,
       try_cast(unit_price::VARCHAR AS DECIMAL(12, 2)) AS unit_price, changed_at, change_id
FROM staged_order_items
