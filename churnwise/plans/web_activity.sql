-- Sessions and activity over [2025-09-01, 2025-10-01) UTC and days since the last visit, per customer.
WITH d AS (
  SELECT customer_id, event_time, lower(trim(event_type)) AS event_type
  FROM (SELECT DISTINCT ON (event_id) * FROM web_events) x
  WHERE customer_id IS NOT NULL AND event_time < TIMESTAMPTZ '2025-10-01 00:00:00+00'
), e AS (SELECT * FROM d WHERE event_time >= TIMESTAMPTZ '2025-09-01 00:00:00+00'),
g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_time)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY customer_id ORDER BY event_time, new_session DESC
                                   ROWS UNBOUNDED PRECEDING) AS session_no
  FROM g
), sess AS (
  SELECT customer_id, session_no,
         bool_or(event_type = 'cart_add') AND NOT bool_or(event_type = 'purchase') AS abandoned
  FROM s GROUP BY customer_id, session_no
), ps AS (
  SELECT customer_id, count(*) AS sessions_30d, count(*) FILTER (WHERE abandoned) AS abandoned_carts_30d
  FROM sess GROUP BY customer_id
), c AS (
  SELECT customer_id,
         count(*) FILTER (WHERE event_type = 'product_view') AS product_views_30d,
         count(*) FILTER (WHERE event_type = 'cart_add') AS cart_adds_30d,
         count(*) FILTER (WHERE event_type = 'wishlist_add') AS wishlist_adds_30d,
         count(*) FILTER (WHERE event_type = 'email_open') AS email_opens_30d,
         count(*) FILTER (WHERE event_type = 'campaign_click') AS campaign_clicks_30d
  FROM e GROUP BY customer_id
), l AS (SELECT customer_id, max(event_time) AS last_t FROM d GROUP BY customer_id)
SELECT p.customer_id,
       coalesce(ps.sessions_30d, 0)::BIGINT AS sessions_30d,
       coalesce(c.product_views_30d, 0)::BIGINT AS product_views_30d,
       coalesce(c.cart_adds_30d, 0)::BIGINT AS cart_adds_30d,
       coalesce(c.wishlist_adds_30d, 0)::BIGINT AS wishlist_adds_30d,
       coalesce(ps.abandoned_carts_30d, 0)::BIGINT AS abandoned_carts_30d,
       coalesce(c.email_opens_30d, 0)::BIGINT AS email_opens_30d,
       coalesce(c.campaign_clicks_30d, 0)::BIGINT AS campaign_clicks_30d,
       coalesce(date_diff('day', CAST(l.last_t AS DATE), DATE '2025-09-30'), 9999)::INTEGER AS last_visit_days_ago
FROM customer_profiles p
LEFT JOIN ps USING (customer_id) LEFT JOIN c USING (customer_id) LEFT JOIN l USING (customer_id)
