WITH states AS (
    FROM order_feed ANTI JOIN shop_orders USING (order_id)
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, message_id DESC) = 1
),
lines AS (
    SELECT order_id, customer_id, status, quantity * unit_price AS worth
    FROM states JOIN (SELECT DISTINCT * FROM order_item_feed) USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, status, quantity * unit_price
    FROM shop_orders JOIN shop_order_items USING (order_id)
)
SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(worth)::DOUBLE AS lifetime_revenue,
       if(total_orders = 1, 'one-time', 'repeat') AS buyer_type
FROM lines
WHERE status = 'completed' AND customer_id IS NOT NULL AND worth IS NOT NULL
GROUP BY customer_id
