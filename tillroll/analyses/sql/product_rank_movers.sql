WITH lines AS (
    SELECT *, (quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
),
monthly AS (
    SELECT product_id, category, date_trunc('month', order_date) AS period, sum(cents) AS worth
    FROM lines JOIN shop_products USING (product_id)
    GROUP BY ALL
),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY category, period ORDER BY worth DESC) AS place FROM monthly),
carried AS (SELECT product_id, period + INTERVAL 1 MONTH AS period, place AS prev_rank FROM ranked)
SELECT product_id, strftime(period, '%Y-%m') AS month, category, worth / 100 AS revenue,
       place AS rank_in_category, prev_rank, prev_rank - place AS places_gained
FROM ranked LEFT JOIN carried USING (product_id, period)
