SELECT * FROM user_feature_mart
