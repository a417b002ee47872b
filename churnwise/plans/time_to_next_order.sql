-- Kaplan-Meier estimate per loyalty tier of the share of waits that last longer than so many days.
WITH once AS (
  SELECT DISTINCT ON (order_id) * FROM order_lines
), alike AS (
  SELECT lower(trim(customer_id, ' ')) AS plain, min(customer_id) AS profile_id
  FROM customer_profiles GROUP BY ALL HAVING count(*) = 1
), days AS (
  SELECT DISTINCT coalesce(p.customer_id, a.profile_id) AS customer_id, o.order_date
  FROM once o
  LEFT JOIN customer_profiles p ON p.customer_id = o.customer_id
  LEFT JOIN alike a ON a.plain = lower(trim(o.customer_id, ' '))
  WHERE o.order_id NOT IN (SELECT order_id || '_DUP' FROM order_lines) AND o.order_date <= DATE '2025-09-30'
), waits AS (
  SELECT coalesce(c.loyalty_tier, 'none') AS loyalty_tier, d.order_date,
         lead(d.order_date) OVER (PARTITION BY d.customer_id ORDER BY d.order_date) AS next_date
  FROM days d JOIN customer_profiles c USING (customer_id)
), lengths AS (
  SELECT loyalty_tier, (coalesce(next_date, DATE '2025-09-30') - order_date)::INTEGER AS days, next_date IS NOT NULL AS ended
  FROM waits
), steps AS (
  SELECT l.loyalty_tier, l.days, (SELECT count(*) FROM lengths x WHERE x.loyalty_tier = l.loyalty_tier AND x.days >= l.days) AS at_risk,
         count(*) AS reorders
  FROM lengths l WHERE ended GROUP BY ALL
)
SELECT s.loyalty_tier, s.days, s.at_risk, s.reorders, product(1 - e.reorders / e.at_risk) AS still_waiting
FROM steps s JOIN steps e ON e.loyalty_tier = s.loyalty_tier AND e.days <= s.days
GROUP BY ALL
