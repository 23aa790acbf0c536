SELECT product_id,
       CASE WHEN price = 0 THEN 'free' WHEN price < cost THEN 'below_cost' ELSE 'covers_cost' END AS pricing
FROM shop_products
