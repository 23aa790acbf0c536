WITH bought AS (
    SELECT DISTINCT customer_id, product_id
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers FROM bought QUALIFY buyers >= 10)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
       count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM counted a JOIN counted b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING 5 * count(*) >= a.buyers + b.buyers - count(*)
