-- Predictions, positive rate, mean probability and first/last time per model version and type.
SELECT model_version, prediction_type, count(*)::BIGINT AS predictions,
       count(*) FILTER (WHERE predicted_class = 1)::BIGINT AS positive_predictions,
       (count(*) FILTER (WHERE predicted_class = 1))::DOUBLE / count(*) AS positive_rate,
       avg(churn_probability) AS mean_probability,
       min(predicted_at) AS first_at, max(predicted_at) AS last_at
FROM prediction_log GROUP BY model_version, prediction_type
