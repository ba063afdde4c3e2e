, ranked AS (
  SELECT *, row_number() OVER (ORDER BY order_count DESC, avg_basket_size DESC, order_dow, order_hour_of_day) AS rn
  FROM slot_rollup WHERE grouping_level = 0 AND order_dow IS NOT NULL AND order_hour_of_day IS NOT NULL
), named AS (
  SELECT *, CASE order_dow WHEN 0 THEN 'Sun' WHEN 1 THEN 'Mon' WHEN 2 THEN 'Tue' WHEN 3 THEN 'Wed'
                  WHEN 4 THEN 'Thu' WHEN 5 THEN 'Fri' WHEN 6 THEN 'Sat' END AS order_day
  FROM ranked WHERE rn <= 10
)
SELECT order_day, order_dow, order_hour_of_day, order_count, avg_basket_size,
       'Prioritize staffing and featured placements on ' || order_day || ' around hour '
         || printf('%02d', order_hour_of_day) || '.' AS recommended_action
FROM named ORDER BY rn
