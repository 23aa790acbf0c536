WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT customer_id, segment, country, count(*) AS total_orders, sum(cents) / 100 AS lifetime_revenue,
       min(order_date) AS first_order, max(order_date) AS last_order,
       if(count(*) = 1, 'one-time', 'repeat') AS buyer_type
FROM sales JOIN shop_customers USING (customer_id)
GROUP BY ALL
