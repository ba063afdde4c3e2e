SELECT count(*) AS checked_groups, count(*) FILTER (WHERE coalesce(matches, false)) AS matched_groups,
       count(*) FILTER (WHERE NOT coalesce(matches, false)) AS mismatched_groups,
       CAST(max(abs(total_items - manual_total_items)) AS BIGINT) AS max_item_gap
FROM validate_cube
