, dept_orders AS (
  SELECT DISTINCT order_id, department_id FROM fact_order_items WHERE department_id IS NOT NULL
), dept_baskets AS (
  SELECT order_id FROM dept_orders GROUP BY order_id HAVING count(*) >= 2
), members AS (
  SELECT * FROM dept_orders WHERE order_id IN (SELECT order_id FROM dept_baskets)
), n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM dept_baskets),
freq AS (SELECT department_id, count(*) AS c FROM members GROUP BY department_id),
pairs AS (
  SELECT x.department_id AS a, y.department_id AS b, count(*) AS nab
  FROM members x JOIN members y ON x.order_id = y.order_id AND x.department_id <> y.department_id
  GROUP BY 1, 2
)
SELECT p.a AS antecedent_department_id, coalesce(da.department, 'Unknown') AS antecedent_department,
       p.b AS consequent_department_id, coalesce(db.department, 'Unknown') AS consequent_department,
       p.nab AS orders_with_both, p.nab / n.n AS support, p.nab / CAST(fa.c AS DOUBLE) AS confidence,
       (p.nab / CAST(fa.c AS DOUBLE)) / (fb.c / n.n) AS lift
FROM pairs p
JOIN freq fa ON p.a = fa.department_id
JOIN freq fb ON p.b = fb.department_id
CROSS JOIN n
LEFT JOIN dim_department da ON p.a = da.department_id
LEFT JOIN dim_department db ON p.b = db.department_id
ORDER BY lift DESC, antecedent_department_id, consequent_department_id
