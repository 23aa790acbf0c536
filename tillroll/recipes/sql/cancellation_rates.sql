SELECT shipping_country AS country, count(*) AS orders,
       round(1000 * count(*) FILTER (status = 'cancelled') / count(*)) / 10 AS cancelled_pct
FROM shop_orders
GROUP BY ALL
