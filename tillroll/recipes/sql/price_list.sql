SELECT category, price, product_id, name
FROM shop_products
ORDER BY category, price, product_id
