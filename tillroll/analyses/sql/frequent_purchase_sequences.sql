WITH purchases AS (
    SELECT DISTINCT customer_id, product_id, order_date
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
),
everybody AS (SELECT count(DISTINCT customer_id) AS n, greatest(20, n / 50) AS needed FROM purchases),
common AS (
    SELECT * FROM purchases
    QUALIFY count(DISTINCT customer_id) OVER (PARTITION BY product_id) >= (SELECT needed FROM everybody)
),
twos AS (
    SELECT customer_id, a.product_id || ',' || b.product_id AS product_ids, min(b.order_date) AS reached
    FROM common a JOIN common b USING (customer_id)
    WHERE b.order_date > a.order_date
    GROUP BY ALL
),
followed AS (
    SELECT customer_id, product_ids, 2::BIGINT AS sequence_length FROM twos
    UNION
    SELECT customer_id, product_ids || ',' || product_id, 3
    FROM (FROM twos QUALIFY count(*) OVER (PARTITION BY product_ids) >= (SELECT needed FROM everybody))
    JOIN common USING (customer_id)
    WHERE order_date > reached
)
SELECT product_ids, sequence_length, count(*) AS customer_count, count(*) / (SELECT n FROM everybody) AS support
FROM followed
GROUP BY product_ids, sequence_length
HAVING count(*) >= (SELECT needed FROM everybody)
