-- One wide modelling row per customer at 2025-09-30: profile, tenure, RFM, support, web, label and split.
WITH rfm AS (
WITH o AS (
  SELECT * FROM order_lines WHERE order_date <= DATE '2025-09-30' AND customer_id IS NOT NULL
), a AS (
  SELECT customer_id, max(order_date) AS last_date,
         count(*) FILTER (WHERE order_date > DATE '2025-04-03') AS frequency_180d,
         sum(gross_amount) FILTER (WHERE order_date > DATE '2025-04-03') AS money,
         avg(returned) FILTER (WHERE order_date > DATE '2025-04-03') AS return_rate_180d,
         avg(discount_pct) FILTER (WHERE order_date > DATE '2025-04-03') AS avg_discount_pct_180d,
         avg(rating) FILTER (WHERE order_date > DATE '2025-04-03') AS avg_rating_180d,
         count(DISTINCT category) FILTER (WHERE order_date > DATE '2025-04-03') AS category_diversity_180d
  FROM o GROUP BY customer_id
)
SELECT p.customer_id,
       coalesce(date_diff('day', a.last_date, DATE '2025-09-30'), 9999)::INTEGER AS recency_days,
       coalesce(a.frequency_180d, 0)::BIGINT AS frequency_180d,
       coalesce(a.money, 0.0) AS monetary_180d,
       a.return_rate_180d, a.avg_discount_pct_180d, a.avg_rating_180d,
       coalesce(a.category_diversity_180d, 0)::BIGINT AS category_diversity_180d
FROM customer_profiles p LEFT JOIN a USING (customer_id)
), sup AS (
WITH a AS (
  SELECT customer_id, count(*) AS ticket_count_90d,
         count(*) FILTER (WHERE sentiment_score < 0) AS neg, count(sentiment_score) AS known,
         avg(resolution_hours) AS res
  FROM support_tickets
  WHERE ticket_date <= DATE '2025-09-30' AND ticket_date > DATE '2025-07-02'
  GROUP BY customer_id
)
SELECT p.customer_id, coalesce(a.ticket_count_90d, 0)::BIGINT AS ticket_count_90d,
       coalesce(a.neg / nullif(a.known, 0)::DOUBLE, 0.0) AS negative_ticket_rate_90d,
       coalesce(a.res, 0.0) AS avg_resolution_hours_90d
FROM customer_profiles p LEFT JOIN a USING (customer_id)
), web AS (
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
)
SELECT p.customer_id, DATE '2025-09-30' AS snapshot_date, p.city_tier, p.age_group, p.acquisition_channel,
       p.loyalty_tier, p.preferred_category, p.marketing_consent,
       rfm.recency_days, rfm.frequency_180d, rfm.monetary_180d, rfm.return_rate_180d, rfm.avg_discount_pct_180d,
       rfm.avg_rating_180d, rfm.category_diversity_180d,
       sup.ticket_count_90d, sup.negative_ticket_rate_90d, sup.avg_resolution_hours_90d,
       date_diff('day', p.signup_date, DATE '2025-09-30')::INTEGER AS days_since_signup,
       web.sessions_30d, web.product_views_30d, web.cart_adds_30d, web.wishlist_adds_30d, web.abandoned_carts_30d,
       web.email_opens_30d, web.campaign_clicks_30d, web.last_visit_days_ago,
       l.churn_next_60d, l.split
FROM customer_profiles p
LEFT JOIN rfm USING (customer_id) LEFT JOIN sup USING (customer_id) LEFT JOIN web USING (customer_id)
LEFT JOIN churn_labels l USING (customer_id)
