SELECT order_dow, order_hour_of_day, count(*) AS stream_order_count,
       avg(CAST(basket_size AS DOUBLE)) AS stream_avg_basket_size,
       CAST(sum(reordered_item_count) AS BIGINT) AS stream_reordered_items
FROM order_feed GROUP BY order_dow, order_hour_of_day
