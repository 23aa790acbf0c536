WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, year(order_date) AS year, segment, cents / 100 AS revenue
FROM sales JOIN shop_customers USING (customer_id)
WHERE order_id IN (SELECT order_id FROM shop_returns)
