WITH counted AS (
    SELECT DISTINCT return_id, category, reason,
           CASE WHEN return_date >= order_date THEN return_date - order_date END AS delay
    FROM shop_returns
    JOIN shop_orders USING (order_id)
    JOIN shop_order_items USING (order_id)
    JOIN shop_products USING (product_id)
)
SELECT category, reason, count(*) AS return_count,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS reason_share,
       avg(delay) AS avg_delay_days, max(delay) AS max_delay_days
FROM counted
GROUP BY category, reason
