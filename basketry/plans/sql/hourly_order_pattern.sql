SELECT CASE order_dow WHEN 0 THEN 'Sun' WHEN 1 THEN 'Mon' WHEN 2 THEN 'Tue' WHEN 3 THEN 'Wed'
                  WHEN 4 THEN 'Thu' WHEN 5 THEN 'Fri' WHEN 6 THEN 'Sat' END AS order_day,
       order_dow, order_hour_of_day, order_count, avg_basket_size
FROM slot_rollup WHERE grouping_level = 0 ORDER BY order_dow NULLS LAST, order_hour_of_day NULLS LAST
