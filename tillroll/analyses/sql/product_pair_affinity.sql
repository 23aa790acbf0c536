WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       count(*) / a.holders AS confidence_a_to_b, count(*) / b.holders AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.holders * b.holders) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
HAVING count(*) >= 5
