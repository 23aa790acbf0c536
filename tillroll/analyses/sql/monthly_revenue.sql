WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS order_count, sum(cents) / 100 AS revenue
FROM sales
GROUP BY ALL
