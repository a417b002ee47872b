-- Training-split mean, population standard deviation and scale of each model feature.
WITH o AS (
  SELECT customer_id, count(*) AS total_orders, coalesce(sum(gross_amount), 0.0) AS total_amount,
         coalesce(avg(gross_amount), 0.0) AS avg_order_value
  FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
), t AS (
  SELECT customer_id, count(*) AS support_ticket_count FROM support_tickets WHERE customer_id IS NOT NULL GROUP BY customer_id
), s AS (
  SELECT coalesce(o.total_orders, 0)::DOUBLE AS total_orders, coalesce(o.total_amount, 0.0) AS total_amount,
         coalesce(o.avg_order_value, 0.0) AS avg_order_value, 0.0 AS recency_days,
         coalesce(t.support_ticket_count, 0)::DOUBLE AS support_ticket_count
  FROM churn_labels l LEFT JOIN o USING (customer_id) LEFT JOIN t USING (customer_id)
  WHERE l.split = 'train'
), u AS (
  SELECT 'total_orders' AS feature, avg(total_orders) AS mean, stddev_pop(total_orders) AS std FROM s
  UNION ALL SELECT 'total_amount', avg(total_amount), stddev_pop(total_amount) FROM s
  UNION ALL SELECT 'avg_order_value', avg(avg_order_value), stddev_pop(avg_order_value) FROM s
  UNION ALL SELECT 'recency_days', avg(recency_days), stddev_pop(recency_days) FROM s
  UNION ALL SELECT 'support_ticket_count', avg(support_ticket_count), stddev_pop(support_ticket_count) FROM s
)
SELECT feature, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS scale FROM u
