WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_date, sum(cents) / 100 AS revenue, sum(sum(cents)) OVER (ORDER BY order_date) / 100 AS revenue_to_date
FROM sales
GROUP BY order_date
