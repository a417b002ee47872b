WITH known AS (
  SELECT p.churn_probability AS p, l.churn_next_60d AS y, least(floor(10 * p.churn_probability), 9)::INT AS bucket
  FROM prediction_log p JOIN churn_labels l USING (customer_id)
  WHERE l.churn_next_60d IS NOT NULL
)
SELECT bucket, count(*) AS predictions, avg(p) AS mean_probability, avg(y) AS churn_rate,
       (SELECT avg((p - y) * (p - y)) FROM known) AS brier_score
FROM known
GROUP BY bucket
