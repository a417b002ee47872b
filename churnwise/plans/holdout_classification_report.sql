-- Per-class precision, recall, F1 and support on the hold-out, with accuracy and averages.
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
, c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND predicted_class = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND predicted_class = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted_class = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND predicted_class = 0) AS tn
  FROM scored
), k AS (
  SELECT '1' AS row_label, coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS precision,
         coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS recall,
         coalesce(2 * tp / nullif(2 * tp + fp + fn, 0)::DOUBLE, 0) AS f1_score, tp + fn AS support FROM c
  UNION ALL
  SELECT '0', coalesce(tn / nullif(tn + fn, 0)::DOUBLE, 0), coalesce(tn / nullif(tn + fp, 0)::DOUBLE, 0),
         coalesce(2 * tn / nullif(2 * tn + fn + fp, 0)::DOUBLE, 0), tn + fp FROM c
)
SELECT row_label, precision, recall, f1_score, support::BIGINT AS support FROM k
UNION ALL
SELECT 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0)::DOUBLE, 0), tp + fp + fn + tn FROM c
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support) FROM k
UNION ALL
SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0),
       coalesce(sum(recall * support) / nullif(sum(support), 0), 0),
       coalesce(sum(f1_score * support) / nullif(sum(support), 0), 0), sum(support) FROM k
