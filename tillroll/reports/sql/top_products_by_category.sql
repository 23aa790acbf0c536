WITH lines AS (
    SELECT *, (quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
),
sold AS (SELECT product_id, sum(quantity)::BIGINT AS units_sold, sum(cents) AS worth FROM lines GROUP BY ALL),
costed AS (
    SELECT *, worth - (units_sold * cost * 100)::BIGINT AS gain FROM sold JOIN shop_products USING (product_id)
)
SELECT category,
       dense_rank() OVER (PARTITION BY category ORDER BY worth DESC) AS rank_in_category,
       name AS product_name, price::DOUBLE AS price, units_sold,
       worth / 100 AS total_revenue,
       gain / 100 AS total_profit,
       round(1000 * gain / nullif(worth, 0)) / 10 AS margin_pct
FROM costed
QUALIFY rank_in_category <= 3
ORDER BY category, rank_in_category, product_id
