SELECT strftime(return_date, '%Y-%m') AS month, count(*) AS return_count FROM shop_returns GROUP BY ALL
