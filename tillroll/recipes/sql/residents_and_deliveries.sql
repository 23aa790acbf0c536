SELECT *
FROM (SELECT country, count(*) AS customers FROM shop_customers GROUP BY ALL)
LEFT JOIN (SELECT shipping_country AS country, count(*) AS orders FROM shop_orders GROUP BY ALL) USING (country)
