WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
),
buyers AS (
    SELECT customer_id, name, segment, country, sum(cents) AS worth
    FROM sales JOIN shop_customers USING (customer_id)
    GROUP BY ALL
)
SELECT row_number() OVER best_first AS rank, name, segment, country,
       worth / 100 AS total_revenue,
       round(1000 * worth / nullif(sum(worth) OVER (), 0)) / 10 AS pct_of_total,
       round(1000 * sum(worth) OVER best_first / nullif(sum(worth) OVER (), 0)) / 10 AS cumulative_pct
FROM buyers
WINDOW best_first AS (ORDER BY worth DESC, customer_id)
ORDER BY rank
LIMIT 20
