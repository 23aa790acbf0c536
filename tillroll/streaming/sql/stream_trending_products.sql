WITH spread AS (
    SELECT make_timestamp(epoch_us(event_time))::DATE - unnest(range(7))::INT AS window_start,
           product_id, category, quantity * unit_price AS worth
    FROM (SELECT DISTINCT * FROM order_item_feed) JOIN shop_products USING (product_id)
    WHERE event_time IS NOT NULL AND quantity * unit_price IS NOT NULL
)
SELECT window_start, product_id, category, sum(worth)::DOUBLE AS booked_value,
       dense_rank() OVER (PARTITION BY window_start, category ORDER BY sum(worth) DESC) AS rank_in_category
FROM spread
GROUP BY window_start, product_id, category
QUALIFY rank_in_category <= 3
