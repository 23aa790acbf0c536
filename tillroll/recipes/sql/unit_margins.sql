SELECT product_id, name AS product_name, price::DOUBLE AS list_price, (price - cost)::DOUBLE AS unit_margin
FROM shop_products
