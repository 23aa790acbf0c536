SELECT * FROM shop_orders WHERE status = 'cancelled' AND shipping_country = 'US'
