SELECT o.order_id, any_value(o.user_id) AS user_id, any_value(o.order_number) AS order_number,
       any_value(o.order_dow) AS order_dow, any_value(o.order_hour_of_day) AS order_hour_of_day,
       any_value(o.days_since_prior_order) AS days_since_prior_order, any_value(f.basket_size) AS basket_size,
       count(e.order_id) AS prior_orders, avg(ef.basket_size) AS prior_avg_basket_size,
       avg(e.days_since_prior_order) AS prior_avg_days_since_prior_order,
       avg(ef.reordered_item_count / ef.basket_size) AS prior_avg_reordered_item_rate,
       avg(ef.distinct_department_count) AS prior_avg_distinct_department_count,
       avg(e.order_hour_of_day) AS prior_avg_order_hour_of_day,
       count(DISTINCT e.order_dow) AS prior_active_days
FROM clean_orders o
LEFT JOIN fact_orders f ON o.order_id = f.order_id
LEFT JOIN clean_orders e ON o.user_id = e.user_id AND e.order_number < o.order_number
LEFT JOIN fact_orders ef ON e.order_id = ef.order_id
WHERE o.order_number IS NOT NULL
GROUP BY o.order_id
