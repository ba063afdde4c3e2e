, filled AS (
  SELECT user_id, CAST(coalesce(total_orders, 0) AS INTEGER) AS total_orders FROM user_feature_mart
), thr AS (
  SELECT CAST(quantile_disc(total_orders, 0.75) AS INTEGER) AS power_user_threshold FROM filled
)
SELECT user_id, total_orders, power_user_threshold,
       CAST(total_orders >= power_user_threshold AS INTEGER) AS power_user
FROM filled CROSS JOIN thr
