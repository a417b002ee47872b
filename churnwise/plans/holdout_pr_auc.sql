-- Step-wise average precision of the fixed model on the hold-out.
WITH f AS (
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
), h AS (
  SELECT l.customer_id,
         coalesce(l.churn_next_60d, 0)::INTEGER AS label,
         1.0 / (1.0 + exp(-(0.3 - 0.15 * coalesce(f.total_orders, 0) - 1e-7 * coalesce(f.total_amount, 0)
                             + 1e-6 * coalesce(f.avg_order_value, 0) + 0.003 * coalesce(f.recency_days, 0)
                             + 0.25 * coalesce(f.support_ticket_count, 0)))) AS churn_probability
  FROM churn_labels l LEFT JOIN f USING (customer_id)
  WHERE l.split = 'test'
), scored AS (
  SELECT *, CASE WHEN churn_probability > 0.5 THEN 1 ELSE 0 END::INTEGER AS predicted_class FROM h
)
, pairs AS (
  SELECT churn_probability AS s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY churn_probability
), cum AS (
  SELECT pos, sum(pos) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp FROM pairs
), tot AS (SELECT sum(pos) AS p, sum(pos * tp / (tp + fp)::DOUBLE) AS a FROM cum)
SELECT coalesce(p, 0)::BIGINT AS positives, CASE WHEN p > 0 THEN a / p END AS average_precision FROM tot
