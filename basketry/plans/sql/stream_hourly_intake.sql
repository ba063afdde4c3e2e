, files AS (
  SELECT batch_id, max(max(received_at)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM order_feed GROUP BY batch_id
),
hours AS (
  SELECT date_trunc('hour', f.received_at) AS window_start, f.order_id,
         coalesce(date_trunc('hour', f.received_at) + INTERVAL 2 HOUR <= b.newest, false) AS late
  FROM order_feed f JOIN files b ON f.batch_id = b.batch_id
)
SELECT window_start, count(*) FILTER (WHERE NOT late) AS row_count,
       count(DISTINCT order_id) FILTER (WHERE NOT late) AS order_count, count(*) FILTER (WHERE late) AS late_row_count
FROM hours GROUP BY window_start
