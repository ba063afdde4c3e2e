, cells AS (
  SELECT i.department_id, s.daypart, count(*) AS lines,
         count(*) FILTER (WHERE i.reordered > 0) AS reordered_lines
  FROM fact_order_items i
  JOIN dim_order_slot s ON i.order_dow = s.order_dow AND i.order_hour_of_day = s.order_hour_of_day
  GROUP BY i.department_id, s.daypart
)
SELECT c.department_id, coalesce(d.department, 'Unknown') AS department, c.daypart, c.lines,
       c.reordered_lines, CAST(c.reordered_lines AS DOUBLE) / c.lines AS reorder_rate
FROM cells c LEFT JOIN dim_department d ON c.department_id = d.department_id
ORDER BY c.department_id NULLS LAST, c.daypart
