-- The five model features from orders and tickets dated on or before 2025-09-30.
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
)
SELECT coalesce(o.customer_id, t.customer_id) AS customer_id,
       coalesce(o.total_orders, 0)::BIGINT AS total_orders,
       coalesce(o.total_amount, 0.0) AS total_amount,
       coalesce(o.avg_order_value, 0.0) AS avg_order_value,
       coalesce(date_diff('day', o.last_order_date, DATE '2025-09-30'), 9999)::INTEGER AS recency_days,
       coalesce(t.support_ticket_count, 0)::BIGINT AS support_ticket_count
FROM o FULL OUTER JOIN t ON o.customer_id = t.customer_id
