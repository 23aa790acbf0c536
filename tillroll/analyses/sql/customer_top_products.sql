WITH lines AS (
    SELECT *, (quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
),
spend AS (
    SELECT customer_id, product_id, sum(quantity)::BIGINT AS units, sum(cents) AS worth FROM lines GROUP BY ALL
)
SELECT customer_id, product_id,
       dense_rank() OVER (PARTITION BY customer_id ORDER BY worth DESC) AS product_rank,
       units, worth / 100 AS revenue,
       worth / nullif(sum(worth) OVER (PARTITION BY customer_id), 0) AS customer_share
FROM spend
QUALIFY product_rank <= 3
