SELECT completed_orders, count(*) AS customers
FROM (SELECT count(*) AS completed_orders FROM shop_orders WHERE status = 'completed' GROUP BY customer_id)
GROUP BY ALL
