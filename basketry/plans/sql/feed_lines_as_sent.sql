, versions AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (
    PARTITION BY order_id, received_at
    ORDER BY batch_id DESC, user_id NULLS FIRST, eval_set NULLS FIRST, order_number NULLS FIRST, order_dow NULLS FIRST,
             order_hour_of_day NULLS FIRST, days_since_prior_order NULLS FIRST, basket_size NULLS FIRST,
             reordered_item_count NULLS FIRST, distinct_department_count NULLS FIRST) = 1
)
SELECT l.*, v.received_at AS version_received_at, v.order_dow, v.order_hour_of_day, v.basket_size
FROM order_feed_lines l ASOF LEFT JOIN versions v ON l.order_id = v.order_id AND l.received_at >= v.received_at
