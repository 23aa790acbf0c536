WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
),
countries AS (
    SELECT shipping_country AS country,
           sum(cents) FILTER (year(order_date) = 2022) AS earlier,
           coalesce(sum(cents) FILTER (year(order_date) = 2023), 0) AS later
    FROM sales
    GROUP BY ALL
)
SELECT country, earlier / 100 AS rev_2022, later / 100 AS rev_2023, (later - earlier) / 100 AS abs_growth,
       round(1000 * (later - earlier) / earlier) / 10 AS yoy_growth_pct
FROM countries
WHERE earlier > 0
ORDER BY yoy_growth_pct DESC, country
