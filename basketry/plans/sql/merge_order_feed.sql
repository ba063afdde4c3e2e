SELECT * FROM order_feed
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY received_at DESC, batch_id DESC, user_id NULLS FIRST, eval_set NULLS FIRST,
           order_number NULLS FIRST, order_dow NULLS FIRST, order_hour_of_day NULLS FIRST,
           days_since_prior_order NULLS FIRST, basket_size NULLS FIRST,
           reordered_item_count NULLS FIRST, distinct_department_count NULLS FIRST) = 1
