-- Served churn probabilities in tenths per prediction type, empty buckets included.
WITH b AS (
  SELECT prediction_type, least(floor(churn_probability * 10), 9)::INTEGER AS bucket FROM prediction_log
), types AS (SELECT DISTINCT prediction_type FROM prediction_log),
grid AS (SELECT prediction_type, r.range::INTEGER AS bucket FROM types, range(0, 10) r)
SELECT g.prediction_type, g.bucket, g.bucket / 10.0 AS lower, (g.bucket + 1) / 10.0 AS upper,
       count(b.bucket)::BIGINT AS predictions
FROM grid g LEFT JOIN b ON b.prediction_type = g.prediction_type AND b.bucket = g.bucket
GROUP BY ALL
