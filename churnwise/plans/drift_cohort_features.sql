-- All-history features (recency to the latest order overall) for both drift cohorts.
WITH snap AS (SELECT max(order_date) AS d FROM order_lines),
o AS (
  SELECT customer_id, count(*) AS total_orders,
         coalesce(sum(gross_amount), 0.0) AS total_amount,
         coalesce(avg(gross_amount), 0.0) AS avg_order_value,
         max(order_date) AS last_order_date
  FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), t AS (
  SELECT customer_id, count(*) AS support_ticket_count
  FROM support_tickets WHERE customer_id IS NOT NULL GROUP BY customer_id
), f AS (
  SELECT coalesce(o.customer_id, t.customer_id) AS customer_id,
         coalesce(o.total_orders, 0)::BIGINT AS total_orders,
         coalesce(o.total_amount, 0.0) AS total_amount,
         coalesce(o.avg_order_value, 0.0) AS avg_order_value,
         coalesce(date_diff('day', o.last_order_date, (SELECT d FROM snap)), 9999)::INTEGER AS recency_days,
         coalesce(t.support_ticket_count, 0)::BIGINT AS support_ticket_count
  FROM o FULL OUTER JOIN t ON o.customer_id = t.customer_id
), c AS (
  SELECT DISTINCT customer_id, CASE WHEN split = 'train' THEN 'baseline' ELSE 'recent' END AS cohort
  FROM churn_labels WHERE customer_id IS NOT NULL AND split IN ('train', 'validation', 'test')
)
SELECT c.cohort, f.* FROM c JOIN f USING (customer_id)
