WITH facts AS (
    SELECT year(order_date) AS year, shipping_country AS country, segment, category,
           order_id, customer_id, quantity, unit_price, cost
    FROM shop_orders
    JOIN shop_order_items USING (order_id)
    JOIN shop_customers USING (customer_id)
    JOIN shop_products USING (product_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
)
SELECT year, country, segment, category,
       sum(quantity * unit_price)::DOUBLE AS revenue, sum(quantity * (unit_price - cost))::DOUBLE AS profit,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS buyer_count
FROM facts
GROUP BY CUBE (year, country, segment, category)
HAVING count(*) > 0
