WITH points AS (
    SELECT category, ln(unit_price / price) AS x, ln(quantity) AS y
    FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
    WHERE status = 'completed' AND quantity > 0 AND unit_price > 0 AND price > 0
)
SELECT category, count(*) AS line_count,
       CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN max(x) - min(x) >= 1e-9 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN max(x) - min(x) >= 1e-9 AND max(y) > min(y) THEN corr(y, x) ^ 2 END AS r_squared
FROM points
GROUP BY category
HAVING count(*) >= 30
