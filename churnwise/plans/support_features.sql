-- 90-day ticket count, negative-sentiment share and mean resolution hours per customer.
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
