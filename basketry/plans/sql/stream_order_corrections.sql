, versions AS (
  SELECT *, lag(received_at) OVER w AS previous, lag(user_id) OVER w AS old_user_id,
         lag(eval_set) OVER w AS old_eval_set,
         lag(order_number) OVER w AS old_order_number,
         lag(order_dow) OVER w AS old_order_dow,
         lag(order_hour_of_day) OVER w AS old_order_hour_of_day,
         lag(days_since_prior_order) OVER w AS old_days_since_prior_order,
         lag(basket_size) OVER w AS old_basket_size,
         lag(reordered_item_count) OVER w AS old_reordered_item_count,
         lag(distinct_department_count) OVER w AS old_distinct_department_count
  FROM (
    SELECT * FROM order_feed
    QUALIFY row_number() OVER (
      PARTITION BY order_id, received_at
      ORDER BY batch_id DESC, user_id NULLS FIRST, eval_set NULLS FIRST, order_number NULLS FIRST, order_dow NULLS FIRST,
               order_hour_of_day NULLS FIRST, days_since_prior_order NULLS FIRST, basket_size NULLS FIRST,
               reordered_item_count NULLS FIRST, distinct_department_count NULLS FIRST) = 1)
  WINDOW w AS (PARTITION BY order_id ORDER BY received_at)
),
changes AS (
  SELECT order_id, received_at, previous AS previous_received_at, list_filter([
    CASE WHEN user_id IS DISTINCT FROM old_user_id THEN 'user_id' END,
    CASE WHEN eval_set IS DISTINCT FROM old_eval_set THEN 'eval_set' END,
    CASE WHEN order_number IS DISTINCT FROM old_order_number THEN 'order_number' END,
    CASE WHEN order_dow IS DISTINCT FROM old_order_dow THEN 'order_dow' END,
    CASE WHEN order_hour_of_day IS DISTINCT FROM old_order_hour_of_day THEN 'order_hour_of_day' END,
    CASE WHEN days_since_prior_order IS DISTINCT FROM old_days_since_prior_order THEN 'days_since_prior_order' END,
    CASE WHEN basket_size IS DISTINCT FROM old_basket_size THEN 'basket_size' END,
    CASE WHEN reordered_item_count IS DISTINCT FROM old_reordered_item_count THEN 'reordered_item_count' END,
    CASE WHEN distinct_department_count IS DISTINCT FROM old_distinct_department_count THEN 'distinct_department_count' END],
    lambda x: x IS NOT NULL) AS changed_columns
  FROM versions WHERE previous IS NOT NULL
)
SELECT * FROM changes WHERE len(changed_columns) > 0
