WITH spelled AS (
    SELECT order_id, customer_id, order_date, shipping_country,
           list_sort(list((product_id, quantity, unit_price))) AS contents,
           sum(quantity * unit_price)::DOUBLE AS order_value
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_id,
       min(order_id) OVER (PARTITION BY customer_id, order_date, shipping_country, contents) AS original_order_id,
       customer_id, order_value
FROM spelled
QUALIFY original_order_id < order_id
