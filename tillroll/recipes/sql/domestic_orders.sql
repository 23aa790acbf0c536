SELECT order_id, customer_id, country
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE shipping_country = country
