WITH checked AS (
    SELECT order_id, customer_id, unnest([
               CASE WHEN item_id IS NULL THEN 'no_lines' END,
               CASE WHEN quantity < 1 OR unit_price < 0 THEN 'bad_line' END,
               CASE WHEN order_date IS NULL THEN 'no_date' END,
               CASE WHEN order_date < signup_date THEN 'before_signup' END,
               CASE WHEN count(DISTINCT return_id) OVER (PARTITION BY order_id) > 1 THEN 'several_returns' END,
               CASE WHEN return_id IS NOT NULL AND status <> 'completed' THEN 'return_not_completed' END,
               CASE WHEN return_date < order_date THEN 'return_before_order' END,
               CASE WHEN return_date - order_date > 30 THEN 'late_return' END
           ]) AS rule
    FROM shop_orders
    LEFT JOIN shop_customers USING (customer_id)
    LEFT JOIN shop_order_items USING (order_id)
    LEFT JOIN shop_returns USING (order_id)
)
SELECT DISTINCT order_id, rule, customer_id FROM checked WHERE rule IS NOT NULL
