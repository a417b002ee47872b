-- Per campaign: sends and cost, and the orders for which it was the customer's latest send within 30 days.
WITH alike AS (
  SELECT lower(trim(customer_id, ' ')) AS plain, min(customer_id) AS profile_id
  FROM customer_profiles GROUP BY ALL HAVING count(*) = 1
), orders AS (
  SELECT o.order_id, o.order_date, o.gross_amount, coalesce(p.customer_id, a.profile_id) AS customer_id
  FROM (SELECT DISTINCT ON (order_id) * FROM order_lines) o
  LEFT JOIN customer_profiles p ON p.customer_id = o.customer_id
  LEFT JOIN alike a ON a.plain = lower(trim(o.customer_id, ' '))
  WHERE o.order_id NOT IN (SELECT order_id || '_DUP' FROM order_lines)
), sends AS (
  SELECT DISTINCT ON (send_id) * FROM campaign_sends
), credited AS (
  SELECT o.order_id, o.customer_id, any_value(o.gross_amount) AS gross_amount,
         arg_max(s.campaign_id, (s.sent_at, s.send_id)) AS campaign_id
  FROM orders o JOIN sends s ON s.customer_id = o.customer_id
   AND o.order_date - CAST(s.sent_at AT TIME ZONE 'UTC' AS DATE) BETWEEN 0 AND 30
  GROUP BY ALL
), won AS (
  SELECT campaign_id, count(*) AS orders, count(DISTINCT customer_id) AS customers, coalesce(sum(gross_amount), 0) AS revenue
  FROM credited GROUP BY campaign_id
), spent AS (
  SELECT campaign_id, count(*) AS sends, sum(cost)::BIGINT AS cost FROM sends GROUP BY campaign_id
)
SELECT campaign_id, sends, cost, coalesce(orders, 0) AS orders, coalesce(customers, 0) AS customers,
       coalesce(revenue, 0.0)::DOUBLE AS revenue, coalesce(revenue, 0.0)::DOUBLE / nullif(cost, 0) AS revenue_per_cost
FROM spent LEFT JOIN won USING (campaign_id)
