WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
),
active AS (
    SELECT customer_id, date_trunc('month', order_date) AS period, sum(cents) AS worth FROM sales GROUP BY ALL
),
marked AS (SELECT *, period = min(period) OVER (PARTITION BY customer_id) AS is_new FROM active),
carried AS (SELECT customer_id, period + INTERVAL 1 MONTH AS period, true AS was_active FROM active),
states AS (SELECT * FROM marked FULL JOIN carried USING (customer_id, period)),
calendar AS (SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS period FROM active)
SELECT strftime(period, '%Y-%m') AS month,
       count(*) FILTER (is_new) AS new_customers,
       count(*) FILTER (NOT is_new AND was_active) AS retained,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS reactivated,
       count(*) FILTER (is_new IS NULL AND was_active) AS lapsed,
       sum(if(is_new, worth, 0)) / 100 AS new_revenue,
       sum(if(NOT is_new, worth, 0)) / 100 AS returning_revenue
FROM calendar LEFT JOIN states USING (period)
GROUP BY ALL
