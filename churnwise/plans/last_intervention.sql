-- Each customer's latest campaign sent before 2025-10-01 UTC (ties to the highest send id) and its cost.
WITH s AS (
  SELECT customer_id, campaign_type, cost,
         row_number() OVER (PARTITION BY customer_id ORDER BY sent_at DESC, send_id DESC) AS rn
  FROM campaign_sends WHERE sent_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'
)
SELECT p.customer_id, coalesce(s.campaign_type, 'none') AS last_campaign_received,
       coalesce(s.cost, 0)::INTEGER AS last_campaign_cost
FROM customer_profiles p LEFT JOIN s ON s.customer_id = p.customer_id AND s.rn = 1
