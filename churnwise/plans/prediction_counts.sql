-- Predictions, positive predictions and positive rate by prediction type.
SELECT prediction_type, count(*)::BIGINT AS predictions,
       count(*) FILTER (WHERE predicted_class = 1)::BIGINT AS positive_predictions,
       (count(*) FILTER (WHERE predicted_class = 1))::DOUBLE / count(*) AS positive_rate
FROM prediction_log GROUP BY prediction_type
