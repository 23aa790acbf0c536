SELECT customer_id, signup_date, row_number() OVER (ORDER BY signup_date, customer_id) AS signup_number
FROM shop_customers
WHERE signup_date IS NOT NULL
