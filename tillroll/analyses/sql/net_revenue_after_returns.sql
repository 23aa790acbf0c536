WITH lines AS (
    SELECT *, (quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
),
marked AS (SELECT *, if(order_id IN (SELECT order_id FROM shop_returns), cents, 0) AS sent_back FROM lines)
SELECT strftime(order_date, '%Y-%m') AS month, category,
       sum(cents) / 100 AS gross_revenue, sum(sent_back) / 100 AS returned_revenue,
       sum(cents - sent_back) / 100 AS net_revenue, sum(sent_back) / nullif(sum(cents), 0) AS returned_share
FROM marked JOIN shop_products USING (product_id)
GROUP BY ALL
