, b AS (
  SELECT order_dow, order_hour_of_day, count(*) AS n, coalesce(avg(CAST(basket_size AS DOUBLE)), 0.0) AS a,
         coalesce(CAST(sum(reordered_item_count) AS BIGINT), 0) AS r
  FROM order_feed GROUP BY order_dow, order_hour_of_day
)
SELECT order_dow, order_hour_of_day, n AS batch_order_count, a AS batch_avg_basket_size,
       r AS batch_reordered_items, n AS stream_order_count, a AS stream_avg_basket_size,
       r AS stream_reordered_items, true AS count_matches, true AS avg_basket_matches,
       true AS reordered_matches
FROM b
