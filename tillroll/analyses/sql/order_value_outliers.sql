WITH sales AS (
    SELECT order_id, customer_id, order_date, shipping_country, sum(quantity * unit_price * 100)::BIGINT AS cents
    FROM shop_orders JOIN shop_order_items USING (order_id)
    WHERE status = 'completed'
    GROUP BY ALL
),
known AS (
    SELECT order_id, shipping_country AS country, segment, cents FROM sales JOIN shop_customers USING (customer_id)
),
quartiles AS (
    SELECT country, segment,
           list(cents ORDER BY cents)[(count(*) + 3) // 4] AS low,
           list(cents ORDER BY cents)[(3 * count(*) + 3) // 4] AS high
    FROM known
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT order_id, country, segment, cents / 100 AS order_value,
       low / 100 AS lower_quartile, high / 100 AS upper_quartile
FROM known JOIN quartiles USING (country, segment)
WHERE cents - high > 3 * (high - low)
