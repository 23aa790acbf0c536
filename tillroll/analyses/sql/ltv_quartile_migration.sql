WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT customer_id, ntile(4) OVER (ORDER BY sum(cents), customer_id) AS quartile
    FROM sales JOIN shop_customers USING (customer_id)
    WHERE order_date <= DATE '2022-12-31'
    GROUP BY customer_id
),
later AS (
    SELECT customer_id, segment, ntile(4) OVER (ORDER BY sum(cents), customer_id) AS quartile,
           sum(if(year(order_date) = 2023, cents, 0)) AS in_year
    FROM sales JOIN shop_customers USING (customer_id)
    WHERE order_date <= DATE '2023-12-31'
    GROUP BY customer_id, segment
)
SELECT segment, coalesce(earlier.quartile, 0) AS quartile_2022, later.quartile AS quartile_2023,
       count(*) AS customer_count, sum(in_year) / 100 AS revenue_2023
FROM later LEFT JOIN earlier USING (customer_id)
GROUP BY ALL
