, filled AS (
  SELECT user_id,
    CAST(coalesce(total_orders, 0) AS DOUBLE) AS total_orders,
    coalesce(avg_basket_size, 0.0) AS avg_basket_size,
    coalesce(avg_days_since_prior_order, 0.0) AS avg_days_since_prior_order,
    coalesce(avg_reordered_item_rate, 0.0) AS avg_reordered_item_rate,
    coalesce(avg_distinct_department_count, 0.0) AS avg_distinct_department_count,
    coalesce(avg_order_hour_of_day, 0.0) AS avg_order_hour_of_day,
    CAST(coalesce(active_days, 0) AS DOUBLE) AS active_days
  FROM user_feature_mart
), s AS (
  SELECT avg(total_orders) m1, stddev_samp(total_orders) s1, avg(avg_basket_size) m2, stddev_samp(avg_basket_size) s2,
         avg(avg_days_since_prior_order) m3, stddev_samp(avg_days_since_prior_order) s3,
         avg(avg_reordered_item_rate) m4, stddev_samp(avg_reordered_item_rate) s4,
         avg(avg_distinct_department_count) m5, stddev_samp(avg_distinct_department_count) s5,
         avg(avg_order_hour_of_day) m6, stddev_samp(avg_order_hour_of_day) s6,
         avg(active_days) m7, stddev_samp(active_days) s7
  FROM filled
)
SELECT user_id,
  CASE WHEN s1 > 0 THEN (total_orders - m1) / s1 ELSE 0.0 END AS total_orders,
  CASE WHEN s2 > 0 THEN (avg_basket_size - m2) / s2 ELSE 0.0 END AS avg_basket_size,
  CASE WHEN s3 > 0 THEN (avg_days_since_prior_order - m3) / s3 ELSE 0.0 END AS avg_days_since_prior_order,
  CASE WHEN s4 > 0 THEN (avg_reordered_item_rate - m4) / s4 ELSE 0.0 END AS avg_reordered_item_rate,
  CASE WHEN s5 > 0 THEN (avg_distinct_department_count - m5) / s5 ELSE 0.0 END AS avg_distinct_department_count,
  CASE WHEN s6 > 0 THEN (avg_order_hour_of_day - m6) / s6 ELSE 0.0 END AS avg_order_hour_of_day,
  CASE WHEN s7 > 0 THEN (active_days - m7) / s7 ELSE 0.0 END AS active_days
FROM filled CROSS JOIN s
