WITH typed AS (
    SELECT * REPLACE (try_cast(unit_price::VARCHAR AS DECIMAL(12, 2)) AS unit_price) FROM staged_order_items
)
SELECT item_id, order_id, product_id, quantity, unit_price, changed_at
FROM (FROM shop_order_items UNION ALL BY NAME FROM typed WHERE COLUMNS(*) IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
