-- Exact number of different active customers per period and channel.
WITH active AS (
  SELECT DISTINCT e.event_time::DATE AS day, e.customer_id, lower(trim(c.acquisition_channel, ' ')) AS channel
  FROM web_events e JOIN customer_profiles c USING (customer_id)
), spread AS (
  SELECT unnest(['day', 'week', 'month']) AS period,
         unnest([day, date_trunc('week', day)::DATE, date_trunc('month', day)::DATE]) AS period_start, customer_id, channel
  FROM active
)
SELECT period, period_start, c AS channel, count(DISTINCT customer_id) AS active_customers
FROM (SELECT *, unnest([channel, 'all']) AS c FROM spread) GROUP BY ALL
