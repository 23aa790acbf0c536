WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
),
buyers AS (
    SELECT segment, if(count(*) = 1, 'one-time', 'repeat') AS buyer_type, sum(cents) AS worth
    FROM sales JOIN shop_customers USING (customer_id)
    GROUP BY customer_id, segment
),
kinds AS (SELECT segment, buyer_type, count(*) AS customer_count, sum(worth) AS worth FROM buyers GROUP BY ALL)
SELECT * EXCLUDE (worth),
       worth / 100 AS total_revenue,
       round(worth / customer_count) / 100 AS avg_revenue_per_customer,
       round(1000 * worth / nullif(sum(worth) OVER (PARTITION BY segment), 0)) / 10 AS pct_of_segment_revenue
FROM kinds
ORDER BY segment, buyer_type
