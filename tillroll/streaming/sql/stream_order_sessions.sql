WITH placed AS (
    SELECT DISTINCT customer_id, order_id, event_time
    FROM order_feed
    WHERE status = 'processing' AND customer_id IS NOT NULL AND order_id IS NOT NULL AND event_time IS NOT NULL
),
marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) + INTERVAL 30 MINUTE
              AS opens
    FROM placed
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_time) AS visit FROM marked
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(DISTINCT order_id) AS order_count
FROM numbered
GROUP BY customer_id, visit
HAVING order_count >= 2
