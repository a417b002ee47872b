-- Fixed-model churn scores, tiers and reasons for every customer active as of 2025-09-30.
WITH o AS (
  SELECT customer_id, count(*) AS total_orders,
         coalesce(sum(gross_amount), 0.0) AS total_amount,
         coalesce(avg(gross_amount), 0.0) AS avg_order_value,
         max(order_date) AS last_order_date
  FROM order_lines
  WHERE customer_id IS NOT NULL AND order_date <= DATE '2025-09-30'
  GROUP BY customer_id
), t AS (
  SELECT customer_id, count(*) AS support_ticket_count
  FROM support_tickets
  WHERE customer_id IS NOT NULL AND ticket_date <= DATE '2025-09-30'
  GROUP BY customer_id
), f AS (
  SELECT coalesce(o.customer_id, t.customer_id) AS customer_id,
         coalesce(o.total_orders, 0)::BIGINT AS total_orders,
         coalesce(o.total_amount, 0.0) AS total_amount,
         coalesce(o.avg_order_value, 0.0) AS avg_order_value,
         coalesce(date_diff('day', o.last_order_date, DATE '2025-09-30'), 9999)::INTEGER AS recency_days,
         coalesce(t.support_ticket_count, 0)::BIGINT AS support_ticket_count
  FROM o FULL OUTER JOIN t ON o.customer_id = t.customer_id
), p AS (
  SELECT *, 1.0 / (1.0 + exp(-(0.3 - 0.15 * total_orders - 1e-7 * total_amount + 1e-6 * avg_order_value
                               + 0.003 * recency_days + 0.25 * support_ticket_count))) AS prob
  FROM f
), d AS (
  SELECT *, CASE WHEN prob >= 0.5 THEN 1 ELSE 0 END AS cls FROM p
)
SELECT customer_id, total_orders, total_amount, avg_order_value, recency_days, support_ticket_count,
       round(prob, 4) AS churn_probability,
       cls::INTEGER AS predicted_class,
       CASE WHEN prob >= 0.7 THEN 'high' WHEN prob >= 0.4 THEN 'medium' ELSE 'low' END AS risk_level,
       coalesce(nullif(concat_ws('; ',
         CASE WHEN recency_days > 180 THEN 'Long time since last purchase' END,
         CASE WHEN total_orders <= 1 THEN 'Low purchase frequency' END,
         CASE WHEN support_ticket_count > 2 THEN 'Multiple support tickets' END), ''),
         CASE WHEN cls = 1 THEN 'Model indicates elevated churn risk' ELSE 'No immediate risk signals' END)
         AS risk_explanation
FROM d
