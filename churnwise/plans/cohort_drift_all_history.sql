-- KS drift, p-value and means per feature between the cohorts, features over all history.
WITH f AS (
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
  )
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
), t AS (SELECT c.cohort, f.* FROM c JOIN f USING (customer_id)),
long AS (
  SELECT cohort, 'total_orders' AS feature, total_orders::DOUBLE AS value FROM t
  UNION ALL SELECT cohort, 'total_amount', total_amount::DOUBLE FROM t
  UNION ALL SELECT cohort, 'avg_order_value', avg_order_value::DOUBLE FROM t
  UNION ALL SELECT cohort, 'recency_days', recency_days::DOUBLE FROM t
  UNION ALL SELECT cohort, 'support_ticket_count', support_ticket_count::DOUBLE FROM t
), counts AS (
  SELECT feature, value,
         count(*) FILTER (WHERE cohort = 'baseline') AS cb,
         count(*) FILTER (WHERE cohort = 'recent') AS cr
  FROM long WHERE value IS NOT NULL GROUP BY feature, value
), cum AS (
  SELECT feature,
         sum(cb) OVER (PARTITION BY feature ORDER BY value ROWS UNBOUNDED PRECEDING) AS ccb,
         sum(cr) OVER (PARTITION BY feature ORDER BY value ROWS UNBOUNDED PRECEDING) AS ccr,
         sum(cb) OVER (PARTITION BY feature) AS n,
         sum(cr) OVER (PARTITION BY feature) AS m
  FROM counts
), ks AS (
  SELECT feature, n, m,
         CASE WHEN n > 0 AND m > 0 THEN max(abs(ccb * m - ccr * n))::DOUBLE / (n * m)::DOUBLE END AS d
  FROM cum GROUP BY feature, n, m
), lam AS (
  SELECT *, n * m / (n + m)::DOUBLE AS e FROM ks
), lam2 AS (
  SELECT *, sqrt(e) * d + 1.0 / (6.0 * sqrt(e)) + (sqrt(e) * d - 1.0) / (4.0 * e) AS l FROM lam
), pv AS (
  SELECT feature,
         CASE WHEN d IS NULL THEN NULL WHEN any_value(l) < 0.2 THEN 1.0
              ELSE least(greatest(2.0 * sum(CASE WHEN k % 2 = 1 THEN 1.0 ELSE -1.0 END
                                             * exp(-2.0 * k * k * l * l)), 0.0), 1.0) END AS p_value
  FROM lam2, range(1, 101) r(k) GROUP BY feature, d
), means AS (
  SELECT feature, avg(value) FILTER (WHERE cohort = 'baseline') AS baseline_mean,
         avg(value) FILTER (WHERE cohort = 'recent') AS recent_mean
  FROM long WHERE value IS NOT NULL GROUP BY feature
), s AS (
  SELECT ks.feature, ks.d AS ks_stat, pv.p_value, means.baseline_mean, means.recent_mean,
         ks.n::BIGINT AS baseline_rows, ks.m::BIGINT AS recent_rows
  FROM ks JOIN pv USING (feature) JOIN means USING (feature)
)
SELECT s.feature, s.ks_stat, s.p_value, s.baseline_mean, s.recent_mean,
       abs(s.recent_mean - s.baseline_mean) AS mean_shift,
       s.baseline_rows, s.recent_rows
FROM s
