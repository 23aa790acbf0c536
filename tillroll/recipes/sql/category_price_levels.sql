SELECT product_id, category, price, dense_rank() OVER (PARTITION BY category ORDER BY price) AS price_level
FROM shop_products
