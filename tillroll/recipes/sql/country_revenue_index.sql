WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
),
years AS (SELECT shipping_country AS country, year(order_date) AS year, sum(cents) AS worth FROM sales GROUP BY ALL)
SELECT country, years.year, years.worth / 100 AS revenue,
       round(1000 * years.worth / nullif(base.worth, 0)) / 10 AS revenue_index
FROM years JOIN years base USING (country)
WHERE base.year = 2021
