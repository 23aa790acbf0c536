WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT country AS customer_country, shipping_country, country <> shipping_country AS cross_border,
       count(*) AS order_count, count(DISTINCT customer_id) AS buyer_count, sum(cents) / 100 AS revenue,
       sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY country), 0) AS origin_share
FROM sales JOIN shop_customers USING (customer_id)
GROUP BY country, shipping_country
