WITH lines AS (
    SELECT *, (quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
)
SELECT product_id, round(sum(cents) / nullif(sum(quantity), 0)) / 100 AS avg_price_paid,
       round(10 * sum(quantity) / count(*)) / 10 AS avg_units
FROM lines JOIN shop_products USING (product_id)
GROUP BY ALL
