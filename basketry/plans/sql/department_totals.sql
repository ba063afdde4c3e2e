, ranked AS (
  SELECT department_id, total_items, distinct_orders,
         CAST(row_number() OVER (ORDER BY total_items DESC, department_id NULLS LAST) AS INTEGER) AS rank
  FROM demand_cube WHERE grouping_level = 1
)
SELECT r.rank, r.department_id, coalesce(d.department, 'Unknown') AS department, r.total_items, r.distinct_orders
FROM ranked r LEFT JOIN dim_department d ON r.department_id = d.department_id
WHERE r.rank <= 10 ORDER BY r.rank
