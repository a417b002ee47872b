-- Monthly KS drift of served churn probabilities per city tier and loyalty tier against the first month.
WITH prof AS (
  SELECT customer_id, lower(trim(city_tier)) AS city_tier, coalesce(loyalty_tier, 'none') AS loyalty_tier
  FROM customer_profiles
), p AS (
  SELECT coalesce(prof.city_tier, 'unknown') AS city_tier, coalesce(prof.loyalty_tier, 'unknown') AS loyalty_tier,
         CAST(date_trunc('month', l.predicted_at) AS DATE) AS month, l.churn_probability AS value
  FROM prediction_log l LEFT JOIN prof ON prof.customer_id = upper(trim(l.customer_id))
  WHERE l.churn_probability IS NOT NULL
), m0 AS (SELECT min(month) AS m0 FROM p),
b AS (SELECT city_tier, loyalty_tier, value FROM p, m0 WHERE month = m0.m0),
seg_months AS (SELECT DISTINCT city_tier, loyalty_tier, month FROM p, m0 WHERE month > m0.m0),
long AS (
  SELECT city_tier, loyalty_tier, month, 'recent' AS side, value FROM p, m0 WHERE month > m0.m0
  UNION ALL
  SELECT sm.city_tier, sm.loyalty_tier, sm.month, 'baseline', b.value
  FROM seg_months sm JOIN b ON b.city_tier = sm.city_tier AND b.loyalty_tier = sm.loyalty_tier
), counts AS (
  SELECT city_tier, loyalty_tier, month, value,
         count(*) FILTER (WHERE side = 'baseline') AS cb, count(*) FILTER (WHERE side = 'recent') AS cr
  FROM long GROUP BY ALL
), cum AS (
  SELECT city_tier, loyalty_tier, month,
         sum(cb) OVER (PARTITION BY city_tier, loyalty_tier, month ORDER BY value ROWS UNBOUNDED PRECEDING) AS ccb,
         sum(cr) OVER (PARTITION BY city_tier, loyalty_tier, month ORDER BY value ROWS UNBOUNDED PRECEDING) AS ccr,
         sum(cb) OVER (PARTITION BY city_tier, loyalty_tier, month) AS n,
         sum(cr) OVER (PARTITION BY city_tier, loyalty_tier, month) AS m
  FROM counts
), ks AS (
  SELECT city_tier, loyalty_tier, month, n, m,
         CASE WHEN n > 0 AND m > 0 THEN max(abs(ccb * m - ccr * n))::DOUBLE / (n * m)::DOUBLE END AS d
  FROM cum GROUP BY city_tier, loyalty_tier, month, n, m
), lam AS (
  SELECT *, sqrt(n * m / nullif(n + m, 0)::DOUBLE) AS se, n * m / nullif(n + m, 0)::DOUBLE AS e FROM ks
), pv AS (
  SELECT city_tier, loyalty_tier, month, any_value(d) AS d, any_value(n) AS n,
         CASE WHEN any_value(d) IS NULL THEN NULL
              WHEN any_value(se * d + 1.0 / (6.0 * se) + (se * d - 1.0) / (4.0 * e)) < 0.2 THEN 1.0
              ELSE least(greatest(2.0 * sum(CASE WHEN k % 2 = 1 THEN 1.0 ELSE -1.0 END
                   * exp(-2.0 * k * k * pow(se * d + 1.0 / (6.0 * se) + (se * d - 1.0) / (4.0 * e), 2))), 0.0), 1.0) END AS p_value
  FROM lam, range(1, 101) r(k) GROUP BY city_tier, loyalty_tier, month
), stats AS (
  SELECT city_tier, loyalty_tier, month, count(*) AS predictions, avg(value) AS mean_probability
  FROM p, m0 WHERE month > m0.m0 GROUP BY city_tier, loyalty_tier, month
), bstats AS (
  SELECT city_tier, loyalty_tier, count(*) AS bn, avg(value) AS baseline_mean FROM b GROUP BY city_tier, loyalty_tier
)
SELECT s.city_tier, s.loyalty_tier, s.month, s.predictions::BIGINT AS predictions, s.mean_probability,
       coalesce(bs.bn, 0)::BIGINT AS baseline_predictions, bs.baseline_mean,
       pv.d AS ks_stat, pv.p_value, coalesce(pv.d > 0.2, false) AS ks_alert
FROM stats s JOIN pv USING (city_tier, loyalty_tier, month)
LEFT JOIN bstats bs USING (city_tier, loyalty_tier)
