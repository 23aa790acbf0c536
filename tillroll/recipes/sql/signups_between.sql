SELECT * FROM shop_customers WHERE signup_date BETWEEN DATE '2022-01-01' AND DATE '2022-06-30'
