WITH lines AS (
    SELECT *, (quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
),
products AS (
    SELECT product_id, category,
           sum(if(year(order_date) = 2022, cents, 0)) AS earlier,
           sum(if(year(order_date) = 2023, cents, 0)) AS later,
           sum(if(year(order_date) = 2022, quantity, 0)) AS earlier_units,
           sum(if(year(order_date) = 2023, quantity, 0)) AS later_units
    FROM lines JOIN shop_products USING (product_id)
    WHERE year(order_date) IN (2022, 2023)
    GROUP BY ALL
),
split AS (
    SELECT *, CASE WHEN least(earlier_units, later_units) > 0
                   THEN round((later_units - earlier_units) * earlier / earlier_units) END AS volume
    FROM products
)
SELECT category, sum(earlier) / 100 AS rev_2022, sum(later) / 100 AS rev_2023,
       coalesce(sum(volume), 0) / 100 AS volume_effect,
       coalesce(sum(later - earlier - volume), 0) / 100 AS price_effect,
       sum(if(volume IS NULL, later - earlier, 0)) / 100 AS assortment_effect
FROM split
GROUP BY ALL
