SELECT order_id, order_date,
       CASE WHEN order_date <= DATE '2023-12-31' THEN least(order_date + 30, DATE '2023-12-31') END AS return_by
FROM shop_orders
WHERE status = 'completed'
