, picked AS (
  SELECT query_name, run_stage, seconds,
         row_number() OVER (PARTITION BY query_name, run_stage ORDER BY measured_at, seconds) AS rn
  FROM stage_timings WHERE run_stage IN ('before_optimize', 'after_optimize')
), q AS (SELECT DISTINCT query_name FROM stage_timings), s AS (
  SELECT q.query_name, b.seconds AS before_optimize, a.seconds AS after_optimize,
         b.seconds - a.seconds AS seconds_saved,
         CASE WHEN a.seconds > 0 THEN b.seconds / a.seconds END AS speedup_ratio
  FROM q
  LEFT JOIN picked b ON b.query_name = q.query_name AND b.run_stage = 'before_optimize' AND b.rn = 1
  LEFT JOIN picked a ON a.query_name = q.query_name AND a.run_stage = 'after_optimize' AND a.rn = 1
)
SELECT *, CASE WHEN seconds_saved >= 0 THEN 'faster_or_equal' ELSE 'slower_on_sample' END AS performance_outcome
FROM s ORDER BY query_name
