SELECT * FROM shop_customers WHERE country IN ('UK', 'Germany', 'France')
