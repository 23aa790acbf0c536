WITH contained AS (
    SELECT DISTINCT category, order_id, status = 'completed' AS completed,
           order_id IN (SELECT order_id FROM shop_returns) AS returned
    FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
),
counted AS (
    SELECT category, count(*) FILTER (completed) AS completed_orders, count(*) FILTER (returned) AS returned_orders
    FROM contained
    GROUP BY ALL
)
SELECT *,
       round(10000 * returned_orders / completed_orders) / 100 AS return_rate_pct,
       rank() OVER (ORDER BY returned_orders / completed_orders DESC) AS return_rank
FROM counted
WHERE completed_orders > 0
ORDER BY return_rank, category
