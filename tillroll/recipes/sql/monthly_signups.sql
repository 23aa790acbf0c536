SELECT strftime(signup_date, '%Y-%m') AS month, count(*) AS signups FROM shop_customers GROUP BY ALL
