SELECT * FROM order_history
