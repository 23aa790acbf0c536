SELECT category, strftime(order_date, '%Y-%m') AS month, count(*) AS line_count,
       count(*) FILTER (unit_price < price) AS discounted_lines,
       count(*) FILTER (unit_price < cost) AS below_cost_lines,
       sum(quantity * unit_price)::DOUBLE AS paid_value,
       sum(quantity * price)::DOUBLE AS catalogue_value,
       sum(quantity * unit_price) / nullif(sum(quantity * price), 0) AS realization
FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
WHERE status = 'completed' AND order_date IS NOT NULL AND quantity > 0
GROUP BY ALL
