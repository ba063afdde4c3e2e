, head AS (
  SELECT order_id, row_number() OVER (ORDER BY order_id) AS row_num
  FROM (SELECT order_id FROM fact_orders ORDER BY order_id LIMIT 4000) t
)
SELECT CAST((row_num - 1) % 4 + 1 AS INTEGER) AS batch_id, count(*) AS rows_written
FROM head GROUP BY 1 ORDER BY 1
