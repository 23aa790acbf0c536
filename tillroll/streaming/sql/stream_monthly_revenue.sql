WITH states AS (
    FROM order_feed
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, message_id DESC) = 1
),
lines AS (SELECT DISTINCT item_id, order_id, (quantity * unit_price * 100)::BIGINT AS cents FROM order_item_feed),
months AS (
    SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS order_count, sum(cents) AS worth
    FROM states JOIN lines USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL AND cents IS NOT NULL
    GROUP BY ALL
)
SELECT month, order_count, worth / 100 AS revenue,
       round(1000 * (worth - earlier) / nullif(earlier, 0)) / 10 AS mom_growth_pct
FROM (SELECT *, lag(worth) OVER (ORDER BY month) AS earlier FROM months)
