WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
),
buyers AS (
    SELECT segment, count(*) AS sales, sum(cents) AS worth,
           ntile(4) OVER (ORDER BY sum(cents), customer_id) AS ltv_quartile
    FROM sales JOIN shop_customers USING (customer_id)
    GROUP BY customer_id, segment
)
SELECT segment, ltv_quartile, count(*) AS customer_count,
       round(sum(worth) / count(*)) / 100 AS avg_ltv,
       min(worth) / 100 AS min_ltv,
       max(worth) / 100 AS max_ltv,
       round(10 * sum(sales) / count(*)) / 10 AS avg_orders
FROM buyers
GROUP BY ALL
ORDER BY segment, ltv_quartile
