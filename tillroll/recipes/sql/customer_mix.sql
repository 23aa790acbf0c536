SELECT country, segment, count(*) AS customers FROM shop_customers GROUP BY ALL
