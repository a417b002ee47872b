-- One row per real order, under its profile's customer id, with suspicious amounts flagged.
WITH q AS (
  SELECT quantile_cont(gross_amount, 0.25) AS q1, quantile_cont(gross_amount, 0.75) AS q3 FROM order_lines
), once AS (
  SELECT DISTINCT ON (order_id) * FROM order_lines
), alike AS (
  SELECT lower(trim(customer_id, ' ')) AS plain, min(customer_id) AS profile_id
  FROM customer_profiles GROUP BY ALL HAVING count(*) = 1
)
SELECT o.order_id, coalesce(p.customer_id, a.profile_id) AS customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'guest' WHEN p.customer_id IS NOT NULL THEN 'exact'
            WHEN a.profile_id IS NOT NULL THEN 'repaired' ELSE 'unknown' END AS customer_match,
       o.order_date, o.category, o.quantity, o.gross_amount, o.discount_pct, o.delivery_days, o.returned, o.rating,
       coalesce(o.gross_amount > (SELECT q3 + 1.5 * (q3 - q1) FROM q), false) AS is_outlier
FROM once o
LEFT JOIN customer_profiles p ON p.customer_id = o.customer_id
LEFT JOIN alike a ON a.plain = lower(trim(o.customer_id, ' '))
WHERE o.order_id NOT IN (SELECT order_id || '_DUP' FROM order_lines)
