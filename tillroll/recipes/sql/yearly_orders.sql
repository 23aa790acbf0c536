SELECT strftime(order_date, '%Y') AS year, status, count(*) AS orders FROM shop_orders GROUP BY ALL
