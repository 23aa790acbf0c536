WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, customer_id, order_date, cents / 100 AS order_value,
       row_number() OVER history AS order_number,
       order_date - lag(order_date) OVER history AS days_since_previous,
       sum(cents) OVER history / 100 AS running_revenue,
       cents / nullif(avg(cents) OVER (PARTITION BY customer_id), 0) AS value_to_mean
FROM sales
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
