, top AS (
  SELECT department_id FROM daypart_department_baskets WHERE department_id IS NOT NULL
  GROUP BY department_id ORDER BY sum(orders_seen) DESC, department_id LIMIT 8
)
SELECT coalesce(d.department, 'Unknown') AS department, b.department_id, b.daypart, b.orders_seen, b.avg_basket_size
FROM daypart_department_baskets b
JOIN top t ON b.department_id = t.department_id
LEFT JOIN dim_department d ON b.department_id = d.department_id
ORDER BY b.department_id, b.daypart
