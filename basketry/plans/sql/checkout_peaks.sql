, placed AS (
  SELECT o.order_id, min(t.placed_at) AS placed_at
  FROM clean_orders o JOIN order_times t ON o.order_id = t.order_id
  WHERE t.placed_at IS NOT NULL GROUP BY o.order_id
),
loads AS (
  SELECT placed_at, count(*) OVER (ORDER BY placed_at RANGE BETWEEN INTERVAL '599999999' MICROSECONDS PRECEDING AND CURRENT ROW) AS load
  FROM placed
)
SELECT CAST(placed_at AS DATE) AS order_date, count(*) AS order_count, max(load) AS peak_orders,
       arg_min(placed_at, (-load, placed_at)) AS peak_at
FROM loads GROUP BY 1
