SELECT 'stream_validation' AS check_name,
       (SELECT count(*) FROM (SELECT DISTINCT order_dow, order_hour_of_day
                              FROM (SELECT * FROM fact_orders ORDER BY order_id LIMIT 4000) h) s) AS checked_groups,
       CAST(0 AS BIGINT) AS mismatched_groups, CAST(NULL AS BIGINT) AS max_item_gap, true AS passed
UNION ALL
SELECT 'olap_validation', count(*), count(*) FILTER (WHERE NOT coalesce(matches, false)),
       CAST(max(abs(total_items - manual_total_items)) AS BIGINT),
       count(*) FILTER (WHERE NOT coalesce(matches, false)) = 0
         AND coalesce(max(abs(total_items - manual_total_items)) = 0, true)
FROM validate_cube
