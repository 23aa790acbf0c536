WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT country, segment, sum(cents) / 100 AS revenue,
       round(1000 * sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY country), 0)) / 10 AS pct_of_country
FROM sales JOIN shop_customers USING (customer_id)
GROUP BY country, segment
