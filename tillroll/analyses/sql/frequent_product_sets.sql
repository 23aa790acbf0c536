WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
),
contained AS (
    SELECT order_id, product_id AS highest, product_id::VARCHAR AS product_ids, 1::BIGINT AS set_size,
           (SELECT count(DISTINCT order_id) FROM baskets) AS all_baskets
    FROM baskets
    UNION ALL
    SELECT order_id, product_id, product_ids || ',' || product_id, set_size + 1, all_baskets
    FROM contained JOIN baskets USING (order_id)
    WHERE product_id > highest AND set_size < 5
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= greatest(5, all_baskets / 10000)
)
SELECT product_ids, set_size, count(*) AS order_count, count(*) / all_baskets AS support
FROM contained
WHERE set_size > 1
GROUP BY product_ids, set_size, all_baskets
