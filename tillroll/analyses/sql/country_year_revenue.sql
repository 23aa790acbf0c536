WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT shipping_country AS country, year(order_date) AS year, sum(cents) / 100 AS revenue
FROM sales
WHERE year(order_date) IN (2022, 2023)
GROUP BY ALL
