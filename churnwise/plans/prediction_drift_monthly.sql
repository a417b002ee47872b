-- Monthly KS drift of served churn probabilities against July 2025.
WITH p AS (
  SELECT CAST(date_trunc('month', predicted_at) AS DATE) AS month, churn_probability AS value FROM prediction_log
), b AS (SELECT value FROM p WHERE month = DATE '2025-07-01'),
months AS (SELECT DISTINCT month FROM p WHERE month > DATE '2025-07-01'),
long AS (
  SELECT month, 'recent' AS side, value FROM p WHERE month > DATE '2025-07-01'
  UNION ALL
  SELECT months.month, 'baseline', b.value FROM months, b
), counts AS (
  SELECT month, value, count(*) FILTER (WHERE side = 'baseline') AS cb, count(*) FILTER (WHERE side = 'recent') AS cr
  FROM long GROUP BY month, value
), cum AS (
  SELECT month,
         sum(cb) OVER (PARTITION BY month ORDER BY value ROWS UNBOUNDED PRECEDING) AS ccb,
         sum(cr) OVER (PARTITION BY month ORDER BY value ROWS UNBOUNDED PRECEDING) AS ccr,
         sum(cb) OVER (PARTITION BY month) AS n, sum(cr) OVER (PARTITION BY month) AS m
  FROM counts
), ks AS (
  SELECT month, n, m, CASE WHEN n > 0 AND m > 0 THEN max(abs(ccb * m - ccr * n))::DOUBLE / (n * m)::DOUBLE END AS d
  FROM cum GROUP BY month, n, m
), lam AS (
  SELECT *, sqrt(n * m / (n + m)::DOUBLE) AS se, n * m / (n + m)::DOUBLE AS e FROM ks
), pv AS (
  SELECT month, any_value(d) AS d,
         CASE WHEN any_value(d) IS NULL THEN NULL
              WHEN any_value(se * d + 1.0 / (6.0 * se) + (se * d - 1.0) / (4.0 * e)) < 0.2 THEN 1.0
              ELSE least(greatest(2.0 * sum(CASE WHEN k % 2 = 1 THEN 1.0 ELSE -1.0 END
                   * exp(-2.0 * k * k * pow(se * d + 1.0 / (6.0 * se) + (se * d - 1.0) / (4.0 * e), 2))), 0.0), 1.0) END AS p_value
  FROM lam, range(1, 101) r(k) GROUP BY month
), stats AS (
  SELECT month, count(*) AS predictions, avg(value) AS mean_probability FROM p WHERE month > DATE '2025-07-01' GROUP BY month
)
SELECT stats.month, stats.predictions::BIGINT AS predictions, stats.mean_probability, pv.d AS ks_stat, pv.p_value
FROM stats JOIN pv USING (month)
