WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT country, dense_rank() OVER (PARTITION BY country ORDER BY sum(cents) DESC) AS place,
       customer_id, sum(cents) / 100 AS revenue
FROM sales JOIN shop_customers USING (customer_id)
GROUP BY country, customer_id
QUALIFY place <= 3
