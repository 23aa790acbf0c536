WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
),
amounts AS (
    SELECT year(order_date) AS year, segment, customer_id, sum(cents) AS worth
    FROM sales JOIN shop_customers USING (customer_id)
    GROUP BY ALL
    HAVING worth > 0
),
placed AS (
    SELECT *, row_number() OVER best_first AS place, sum(worth) OVER best_first AS running,
           count(*) OVER peers AS n, sum(worth) OVER peers AS total
    FROM amounts
    WINDOW peers AS (PARTITION BY year, segment),
           best_first AS (PARTITION BY year, segment ORDER BY worth DESC, customer_id)
)
SELECT year, segment, count(*) AS customer_count, sum(worth) / 100 AS revenue,
       sum(worth) FILTER (place <= ceil(n / 100)) / sum(worth) AS top_percent_share,
       1 + count(*) FILTER (5 * running < 4 * total) AS customers_for_80_pct,
       sum(running - place * worth) / (count(*) * sum(worth)) AS gini
FROM placed
GROUP BY ALL
