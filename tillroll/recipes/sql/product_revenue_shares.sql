WITH lines AS (
    SELECT *, (quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
)
SELECT product_id, sum(cents) / 100 AS revenue, sum(cents) / nullif(sum(sum(cents)) OVER (), 0) AS revenue_share
FROM lines JOIN shop_products USING (product_id)
GROUP BY product_id
