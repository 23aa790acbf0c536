SELECT reason, count(*) AS return_count FROM shop_returns GROUP BY ALL
