SELECT department_id, order_hour_of_day, count(*) AS items_seen
FROM fact_order_items WHERE department_id IS NOT NULL GROUP BY department_id, order_hour_of_day
