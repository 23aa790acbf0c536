WITH products AS (
    SELECT product_id, category, count(DISTINCT order_id) AS completed_orders,
           count(DISTINCT order_id) FILTER (return_id IS NOT NULL) AS returned_orders
    FROM shop_orders
    JOIN shop_order_items USING (order_id)
    JOIN shop_products USING (product_id)
    LEFT JOIN shop_returns USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT *, returned_orders / completed_orders AS return_rate,
       sum(returned_orders) OVER peers / sum(completed_orders) OVER peers AS category_rate,
       rank() OVER (PARTITION BY category ORDER BY returned_orders / completed_orders DESC) AS rate_rank
FROM products
WINDOW peers AS (PARTITION BY category)
