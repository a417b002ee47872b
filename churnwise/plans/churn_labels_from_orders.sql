-- 1 when a customer has no order in (2025-09-30, 2025-11-29], else 0.
SELECT p.customer_id,
       CASE WHEN EXISTS (
         SELECT 1 FROM order_lines o
         WHERE o.customer_id = p.customer_id
           AND o.order_date > DATE '2025-09-30' AND o.order_date <= DATE '2025-11-29'
       ) THEN 0 ELSE 1 END::INTEGER AS churn_next_60d
FROM customer_profiles p
