WITH lines AS (
    SELECT *, (quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
)
SELECT category,
       count(*) AS units_sold,
       sum(cents) / 100 AS gross_revenue,
       sum(cost_cents) / 100 AS total_cost,
       sum(cents - cost_cents) / 100 AS gross_profit,
       round(1000 * sum(cents - cost_cents) / nullif(sum(cents), 0)) / 10 AS margin_pct,
       rank() OVER (ORDER BY sum(cents) DESC) AS revenue_rank,
       rank() OVER (ORDER BY sum(cents - cost_cents) DESC) AS profit_rank
FROM (SELECT *, (quantity * cost * 100)::BIGINT AS cost_cents FROM lines JOIN shop_products USING (product_id))
GROUP BY category
ORDER BY revenue_rank, category
