-- Visits per identified customer, split at more than 30 minutes of inactivity.
WITH e AS (
  SELECT customer_id, event_time, lower(trim(event_type)) AS event_type
  FROM (SELECT DISTINCT ON (event_id) * FROM web_events) d
  WHERE customer_id IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_time)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY customer_id ORDER BY event_time, new_session DESC
                                   ROWS UNBOUNDED PRECEDING) AS session_no
  FROM g
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE event_type = 'product_view')::BIGINT AS product_views,
       count(*) FILTER (WHERE event_type = 'cart_add')::BIGINT AS cart_adds,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
       count(*) FILTER (WHERE event_type = 'cart_add') > 0 AND count(*) FILTER (WHERE event_type = 'purchase') = 0
         AS abandoned_cart
FROM s GROUP BY customer_id, session_no
