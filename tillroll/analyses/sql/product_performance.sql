WITH lines AS (
    SELECT *, (quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
)
SELECT product_id, category,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(cents), 0) / 100 AS total_revenue,
       coalesce(sum(quantity * (unit_price - cost)), 0)::DOUBLE AS total_profit,
       count(DISTINCT customer_id) AS buyer_count,
       coalesce(sum(cents), 0) / nullif(sum(sum(cents)) OVER (PARTITION BY category), 0) AS category_share,
       max(order_date) AS last_sold
FROM shop_products LEFT JOIN lines USING (product_id)
GROUP BY product_id, category
