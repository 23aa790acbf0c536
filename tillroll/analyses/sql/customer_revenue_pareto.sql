WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
),
buyers AS (SELECT customer_id, sum(cents) AS worth FROM sales JOIN shop_customers USING (customer_id) GROUP BY ALL)
SELECT customer_id, worth / 100 AS total_revenue,
       row_number() OVER best_first AS position,
       rank() OVER (ORDER BY worth DESC) AS revenue_rank,
       sum(worth) OVER best_first / 100 AS running_total,
       sum(worth) OVER best_first / nullif(sum(worth) OVER (), 0) AS cumulative_share
FROM buyers
WINDOW best_first AS (ORDER BY worth DESC, customer_id)
