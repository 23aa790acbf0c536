SELECT order_id, customer_id, order_date, status, shipping_country,
       min(event_time) OVER (PARTITION BY order_id) AS first_seen_at, event_time AS updated_at,
       count(*) OVER (PARTITION BY order_id) AS message_count
FROM (SELECT DISTINCT * FROM order_feed WHERE order_id IS NOT NULL AND event_time IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, message_id DESC) = 1
