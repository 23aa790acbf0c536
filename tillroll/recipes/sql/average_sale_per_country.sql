WITH lines AS (
    SELECT *, (quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
)
SELECT shipping_country AS country, count(*) / count(DISTINCT order_id) AS avg_line_items,
       round(sum(cents) / count(DISTINCT order_id)) / 100 AS avg_order_value
FROM lines
GROUP BY ALL
