SELECT * FROM shop_orders WHERE user_id IS NOT NULL AND ((user_id % 10) + 10) % 10 = 0
