-- Daily positive rate against the pooled rate of all earlier days.
WITH d AS (
  SELECT CAST(predicted_at AS DATE) AS day, count(*) AS predictions,
         count(*) FILTER (WHERE predicted_class = 1) AS positives
  FROM prediction_log GROUP BY 1
), h AS (
  SELECT *, positives / predictions::DOUBLE AS rate,
         sum(positives) OVER w / nullif(sum(predictions) OVER w, 0)::DOUBLE AS historical_rate
  FROM d WINDOW w AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT day, predictions::BIGINT AS predictions, positives::BIGINT AS positives, rate, historical_rate,
       coalesce(rate > 2 * historical_rate OR rate < 0.5 * historical_rate, false) AS alert
FROM h
