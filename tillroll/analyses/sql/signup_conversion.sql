WITH waits AS (
    SELECT signup_date, segment,
           (SELECT min(order_date)
            FROM shop_orders o
            WHERE o.customer_id = c.customer_id AND status = 'completed' AND order_date >= signup_date
           ) - signup_date AS wait
    FROM shop_customers c
    WHERE signup_date IS NOT NULL
)
SELECT strftime(signup_date, '%Y-%m') AS signup_month, segment, count(*) AS signups, count(wait) AS buyers,
       count(*) FILTER (wait <= 30) AS buyers_within_30_days, median(wait)::DOUBLE AS median_wait_days
FROM waits
GROUP BY ALL
