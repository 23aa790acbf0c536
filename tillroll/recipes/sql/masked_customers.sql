SELECT * REPLACE ('Customer ' || customer_id AS name, 'customer' || customer_id || '@shop.example' AS email)
FROM shop_customers
