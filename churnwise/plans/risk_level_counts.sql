-- Prediction counts by route, class and tier; by tier; and batch totals by route.
WITH p AS (
  SELECT CASE prediction_type WHEN 'single' THEN '/predict' WHEN 'batch' THEN '/batch_predict' END AS route,
         predicted_class, risk_level, prediction_type
  FROM prediction_log
)
SELECT 'route_class_tier' AS grouping, route, predicted_class, risk_level,
       count(*)::BIGINT AS predictions, count(*) FILTER (WHERE predicted_class = 1)::BIGINT AS positive_predictions
FROM p GROUP BY route, predicted_class, risk_level
UNION ALL
SELECT 'tier', NULL, NULL, risk_level, count(*), count(*) FILTER (WHERE predicted_class = 1)
FROM p GROUP BY risk_level
UNION ALL
SELECT 'batch_route', route, NULL, NULL, count(*), count(*) FILTER (WHERE predicted_class = 1)
FROM p WHERE prediction_type = 'batch' GROUP BY route
