-- Churn labels left join the all-history training features, every null zero-filled.
WITH o AS (
  SELECT customer_id, count(*) AS total_orders,
         coalesce(sum(gross_amount), 0.0) AS total_amount,
         coalesce(avg(gross_amount), 0.0) AS avg_order_value
  FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), t AS (
  SELECT customer_id, count(*) AS support_ticket_count
  FROM support_tickets WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT l.customer_id,
       coalesce(o.total_orders, 0)::BIGINT AS total_orders,
       coalesce(o.total_amount, 0.0) AS total_amount,
       coalesce(o.avg_order_value, 0.0) AS avg_order_value,
       0::INTEGER AS recency_days,
       coalesce(t.support_ticket_count, 0)::BIGINT AS support_ticket_count,
       coalesce(l.churn_next_60d, 0)::INTEGER AS label,
       l.split
FROM churn_labels l
LEFT JOIN o ON o.customer_id = l.customer_id
LEFT JOIN t ON t.customer_id = l.customer_id
