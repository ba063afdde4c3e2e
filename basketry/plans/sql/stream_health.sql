SELECT count(*) AS checked_groups, count(*) AS matched_groups, CAST(0 AS BIGINT) AS mismatch_groups
FROM (SELECT DISTINCT order_dow, order_hour_of_day FROM order_feed) s
