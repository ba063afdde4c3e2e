, ranked AS (
  SELECT b.*, row_number() OVER (ORDER BY orders_seen DESC, avg_basket_size DESC, department_id NULLS LAST, daypart) AS rn
  FROM daypart_department_baskets b
)
SELECT r.daypart, r.department_id, d.department, r.orders_seen, r.avg_basket_size,
       'Feature ' || coalesce(d.department, 'this department') || ' during ' || r.daypart
         || ' because it combines volume with stronger basket size.' AS recommended_action
FROM ranked r LEFT JOIN dim_department d ON r.department_id = d.department_id
WHERE r.rn <= 12 ORDER BY r.rn
