SELECT * FROM shop_order_items WHERE quantity >= 10
