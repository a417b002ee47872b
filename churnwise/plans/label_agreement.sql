-- Supplied churn labels against labels recomputed from post-snapshot orders.
WITH derived AS (
  SELECT p.customer_id,
         CASE WHEN EXISTS (
           SELECT 1 FROM order_lines o
           WHERE o.customer_id = p.customer_id
             AND o.order_date > DATE '2025-09-30' AND o.order_date <= DATE '2025-11-29'
         ) THEN 0 ELSE 1 END::INTEGER AS derived_label
  FROM customer_profiles p
)
SELECT l.churn_next_60d AS given_label, d.derived_label, count(*)::BIGINT AS customers
FROM churn_labels l LEFT JOIN derived d USING (customer_id)
GROUP BY ALL
