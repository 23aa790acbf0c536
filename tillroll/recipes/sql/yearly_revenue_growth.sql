WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
),
years AS (SELECT year(order_date) AS year, sum(cents) AS worth FROM sales GROUP BY ALL)
SELECT year, worth / 100 AS revenue, round(1000 * (worth - earlier) / nullif(earlier, 0)) / 10 AS growth_pct
FROM (SELECT *, lag(worth) OVER (ORDER BY year) AS earlier FROM years)
