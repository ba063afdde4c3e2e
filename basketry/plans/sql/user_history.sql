SELECT * FROM user_history
