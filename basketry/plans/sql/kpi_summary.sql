SELECT (SELECT count(*) FROM fact_orders) AS total_orders,
       (SELECT count(*) FROM fact_order_items) AS total_items,
       (SELECT count(*) FROM association_rules) AS recommendation_rules,
       (SELECT count(*) FROM (SELECT DISTINCT order_dow, order_hour_of_day
                              FROM (SELECT * FROM fact_orders ORDER BY order_id LIMIT 4000) h) s)
         AS validated_stream_groups
