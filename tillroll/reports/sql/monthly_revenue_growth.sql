WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
),
months AS (SELECT strftime(order_date, '%Y-%m') AS month, sum(cents) AS cents FROM sales GROUP BY ALL)
SELECT month,
       cents / 100 AS revenue,
       earlier / 100 AS prev_month_revenue,
       round(1000 * (cents - earlier) / nullif(earlier, 0)) / 10 AS mom_growth_pct
FROM (SELECT *, lag(cents) OVER (ORDER BY month) AS earlier FROM months)
ORDER BY month
