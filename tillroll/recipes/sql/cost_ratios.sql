SELECT product_id, cost / nullif(price, 0) AS cost_ratio FROM shop_products
