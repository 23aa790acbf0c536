WITH lines AS (
    SELECT *, (quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
)
SELECT category,
       sum(if(year(order_date) = 2021, cents, 0)) / 100 AS rev_2021,
       sum(if(year(order_date) = 2022, cents, 0)) / 100 AS rev_2022,
       sum(if(year(order_date) = 2023, cents, 0)) / 100 AS rev_2023
FROM lines JOIN shop_products USING (product_id)
WHERE year(order_date) BETWEEN 2021 AND 2023
GROUP BY ALL
