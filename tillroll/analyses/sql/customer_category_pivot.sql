WITH lines AS (
    SELECT *, (quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
)
SELECT customer_id,
       sum(if(category = 'Electronics', cents, 0)) / 100 AS electronics,
       sum(if(category = 'Apparel', cents, 0)) / 100 AS apparel,
       sum(if(category = 'Home & Garden', cents, 0)) / 100 AS home_garden,
       sum(if(category = 'Sports', cents, 0)) / 100 AS sports,
       sum(if(category = 'Books', cents, 0)) / 100 AS books,
       sum(if(category = 'Beauty', cents, 0)) / 100 AS beauty,
       sum(if(category IN ('Electronics', 'Apparel', 'Home & Garden', 'Sports', 'Books', 'Beauty'),
              0, coalesce(cents, 0))) / 100 AS other_revenue,
       coalesce(sum(cents), 0) / 100 AS total_revenue
FROM shop_customers LEFT JOIN lines USING (customer_id) LEFT JOIN shop_products USING (product_id)
GROUP BY ALL
