SELECT query_name, run_stage, seconds FROM stage_timings
ORDER BY query_name, CASE run_stage WHEN 'before_optimize' THEN 1 WHEN 'after_optimize' THEN 2 ELSE 3 END, measured_at
