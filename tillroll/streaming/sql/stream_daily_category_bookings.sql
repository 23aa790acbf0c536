SELECT make_timestamp(epoch_us(event_time))::DATE AS day, category, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, sum(quantity * unit_price)::DOUBLE AS booked_value
FROM (SELECT DISTINCT * FROM order_item_feed) JOIN shop_products USING (product_id)
WHERE quantity * unit_price IS NOT NULL AND received_at <= event_time + INTERVAL 48 HOUR
GROUP BY ALL
