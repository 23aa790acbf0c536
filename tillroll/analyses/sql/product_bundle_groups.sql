WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM baskets),
links AS (
    SELECT a.product_id AS here, b.product_id AS there
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.holders, b.holders
    HAVING count(*) >= 3 AND 10 * count(*) >= a.holders + b.holders - count(*)
),
reach AS (
    SELECT here AS product_id, here FROM links
    UNION
    SELECT product_id, there FROM reach JOIN links USING (here)
)
SELECT product_id, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
