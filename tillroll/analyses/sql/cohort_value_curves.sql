WITH purchases AS (
    SELECT customer_id, coalesce(quantity * unit_price, 0) AS worth, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort,
           max(order_date) OVER () AS latest
    FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
),
cohorts AS (SELECT cohort, latest, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL),
calendar AS (SELECT *, unnest(generate_series(0, date_diff('month', cohort, latest))) AS month_offset FROM cohorts),
activity AS (
    SELECT cohort, date_diff('month', cohort, order_date) AS month_offset,
           count(DISTINCT customer_id) AS active, sum(worth) AS worth
    FROM purchases
    GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, month_offset, cohort_size,
       coalesce(active, 0) AS active_customers, coalesce(worth, 0)::DOUBLE AS revenue,
       sum(worth) OVER (PARTITION BY cohort ORDER BY month_offset) / cohort_size AS cumulative_revenue_per_customer
FROM calendar LEFT JOIN activity USING (cohort, month_offset)
