WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT order_id, cents / 100 AS order_value, ntile(10) OVER (ORDER BY cents, order_id) AS decile FROM sales
