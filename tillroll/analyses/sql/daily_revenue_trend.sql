WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
),
days AS (SELECT shipping_country AS country, order_date AS day, sum(cents) AS worth FROM sales GROUP BY ALL),
spans AS (SELECT DISTINCT country, min(day) OVER () AS opening, max(day) OVER () AS closing FROM days),
calendar AS (SELECT country, unnest(generate_series(opening, closing, INTERVAL 1 DAY))::DATE AS day FROM spans),
series AS (SELECT country, day, coalesce(worth, 0) AS worth FROM calendar LEFT JOIN days USING (country, day))
SELECT country, day, worth / 100 AS revenue,
       sum(worth) OVER (PARTITION BY country ORDER BY day ROWS 6 PRECEDING) / 100 AS revenue_7d,
       sum(worth) OVER (PARTITION BY country ORDER BY day ROWS 27 PRECEDING) / 100 AS revenue_28d,
       sum(worth) OVER (PARTITION BY country, year(day) ORDER BY day) / 100 AS revenue_ytd,
       lag(worth, 364) OVER (PARTITION BY country ORDER BY day) / 100 AS revenue_year_before
FROM series
