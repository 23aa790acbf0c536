SELECT status, count(*) AS orders, count(order_date) AS dated_orders FROM shop_orders GROUP BY ALL
