WITH costs AS (
    SELECT product_id, changed_at, change_id, try_cast(cost::VARCHAR AS DECIMAL(12, 2)) AS new_cost
    FROM staged_products
),
lines AS (
    SELECT DISTINCT item_id, product_id, event_time, quantity, unit_price, cost
    FROM order_item_feed JOIN shop_products USING (product_id)
    WHERE event_time IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
),
costed AS (
    SELECT *, (SELECT arg_max(new_cost, (changed_at, change_id))
               FROM costs
               WHERE costs.product_id = lines.product_id AND changed_at <= event_time AND new_cost IS NOT NULL
              ) AS cost_then
    FROM lines
)
SELECT product_id, count(*) AS line_count, sum(quantity * unit_price)::DOUBLE AS ordered_value,
       sum(quantity * (unit_price - cost))::DOUBLE AS stored_cost_profit,
       sum(quantity * (unit_price - coalesce(cost_then, cost)))::DOUBLE AS historical_cost_profit
FROM costed
GROUP BY ALL
