WITH lines AS (
    SELECT *, (quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
),
baskets AS (
    SELECT order_id, shipping_country, segment, count(*) AS size, sum(quantity) AS units, sum(cents) AS worth
    FROM lines JOIN shop_customers USING (customer_id)
    GROUP BY ALL
)
SELECT shipping_country AS country, segment, count(*) AS order_count,
       round(100 * sum(size) / count(*)) / 100 AS avg_line_items,
       round(100 * sum(units) / count(*)) / 100 AS avg_units,
       round(sum(worth) / count(*)) / 100 AS avg_order_value,
       max(worth) / 100 AS max_order_value
FROM baskets
GROUP BY ALL
HAVING count(*) >= 5
ORDER BY avg_order_value DESC, country, segment
