WITH histories AS (
    SELECT segment, list(order_date ORDER BY order_date) AS dates, max(max(order_date)) OVER () AS latest
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY customer_id, segment
),
durations AS (
    SELECT segment, coalesce(dates[2], latest) - dates[1] AS days,
           count(*) AS customers, count(dates[2]) AS repeaters
    FROM histories
    GROUP BY ALL
),
steps AS (
    SELECT segment, days, sum(customers) OVER (PARTITION BY segment ORDER BY days DESC)::BIGINT AS at_risk, repeaters
    FROM durations
)
SELECT *, product(1 - repeaters / at_risk) OVER (PARTITION BY segment ORDER BY days) AS still_one_time
FROM steps
WHERE repeaters > 0
