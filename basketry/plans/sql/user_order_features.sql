SELECT * FROM user_order_features
