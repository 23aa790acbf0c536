WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT customer_id, segment, sum(cents) / 100 AS lifetime_revenue,
       ntile(4) OVER by_value AS ltv_quartile, ntile(100) OVER by_value AS ltv_percentile
FROM sales JOIN shop_customers USING (customer_id)
GROUP BY customer_id, segment
WINDOW by_value AS (ORDER BY sum(cents), customer_id)
