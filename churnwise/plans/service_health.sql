-- Hourly success rate, 5xx rate, exact p95 latency, failed health checks and the alert rule.
WITH h AS (
  SELECT date_trunc('hour', received_at) AS window_start, count(*) AS requests,
         (count(*) FILTER (WHERE status_code < 400))::DOUBLE / count(*) AS success_rate,
         (count(*) FILTER (WHERE status_code >= 500))::DOUBLE / count(*) AS error_5xx_rate,
         quantile_cont(duration_ms, 0.95) AS p95_ms,
         count(*) FILTER (WHERE method = 'GET' AND path = '/health' AND status_code <> 200) AS health_failures
  FROM api_requests GROUP BY 1
)
SELECT window_start, requests::BIGINT AS requests, success_rate, error_5xx_rate, p95_ms,
       health_failures::BIGINT AS health_failures,
       error_5xx_rate > 0.01 OR p95_ms > 500 OR health_failures > 0 AS alert
FROM h
