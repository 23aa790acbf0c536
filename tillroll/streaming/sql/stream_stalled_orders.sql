WITH waits AS (
    SELECT order_id,
           min(event_time) FILTER (status = 'processing') AS opened_at,
           min(event_time) FILTER (status IN ('completed', 'cancelled')) AS closed_at,
           max(max(event_time)) OVER () AS clock
    FROM order_feed
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id, opened_at, closed_at, closed_at IS NULL AS still_open
FROM waits
WHERE coalesce(closed_at, clock) > opened_at + INTERVAL 72 HOUR
