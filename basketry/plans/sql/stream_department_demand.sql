, latest AS (
  SELECT order_id, order_dow, order_hour_of_day FROM order_feed
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY received_at DESC, batch_id DESC, user_id NULLS FIRST, eval_set NULLS FIRST,
             order_number NULLS FIRST, order_dow NULLS FIRST, order_hour_of_day NULLS FIRST) = 1
)
SELECT o.order_dow, o.order_hour_of_day, p.department_id, count(*) AS item_count,
       count(DISTINCT l.order_id) AS order_count
FROM (SELECT DISTINCT order_id, line_number, product_id FROM order_feed_lines) l
JOIN latest o ON l.order_id = o.order_id
LEFT JOIN dim_product p ON l.product_id = p.product_id
GROUP BY ALL
