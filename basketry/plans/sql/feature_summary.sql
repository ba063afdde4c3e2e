SELECT 'users_profiled' AS summary_item, CAST(count(DISTINCT user_id) AS DOUBLE) AS value FROM user_feature_mart
UNION ALL SELECT 'avg_total_orders', coalesce(avg(CAST(total_orders AS DOUBLE)), 0.0) FROM user_feature_mart
UNION ALL SELECT 'avg_basket_size', coalesce(avg(avg_basket_size), 0.0) FROM user_feature_mart
UNION ALL SELECT 'avg_reordered_item_rate', coalesce(avg(avg_reordered_item_rate), 0.0) FROM user_feature_mart
UNION ALL SELECT 'avg_active_days', coalesce(avg(CAST(active_days AS DOUBLE)), 0.0) FROM user_feature_mart
