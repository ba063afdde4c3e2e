, days AS (
  SELECT o.user_id, o.order_id, CAST(min(t.placed_at) AS DATE) AS day
  FROM clean_orders o JOIN order_times t ON o.order_id = t.order_id
  WHERE t.placed_at IS NOT NULL GROUP BY o.user_id, o.order_id
),
gaps AS (
  SELECT *, day - lag(day) OVER (PARTITION BY user_id ORDER BY day, order_id) AS away FROM days
),
spells AS (
  SELECT *, sum(CASE WHEN away <= 30 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY day, order_id) AS spell FROM gaps
)
SELECT user_id, CAST(spell AS INTEGER) AS spell_number, min(day) AS first_order_date, max(day) AS last_order_date,
       count(*) AS order_count, CAST(max(away) FILTER (WHERE away > 30) AS INTEGER) AS days_away
FROM spells GROUP BY user_id, spell
