-- Latency count, sum, extremes, upper-inclusive bucket counts and exact p50/p95 by method, path and status.
SELECT method, path, status_code, count(*)::BIGINT AS requests,
       sum(duration_ms) AS sum_ms, min(duration_ms) AS min_ms, max(duration_ms) AS max_ms,
       [count(*) FILTER (WHERE duration_ms <= 0),
        count(*) FILTER (WHERE duration_ms > 0 AND duration_ms <= 5),
        count(*) FILTER (WHERE duration_ms > 5 AND duration_ms <= 10),
        count(*) FILTER (WHERE duration_ms > 10 AND duration_ms <= 25),
        count(*) FILTER (WHERE duration_ms > 25 AND duration_ms <= 50),
        count(*) FILTER (WHERE duration_ms > 50 AND duration_ms <= 75),
        count(*) FILTER (WHERE duration_ms > 75 AND duration_ms <= 100),
        count(*) FILTER (WHERE duration_ms > 100 AND duration_ms <= 250),
        count(*) FILTER (WHERE duration_ms > 250 AND duration_ms <= 500),
        count(*) FILTER (WHERE duration_ms > 500 AND duration_ms <= 750),
        count(*) FILTER (WHERE duration_ms > 750 AND duration_ms <= 1000),
        count(*) FILTER (WHERE duration_ms > 1000 AND duration_ms <= 2500),
        count(*) FILTER (WHERE duration_ms > 2500 AND duration_ms <= 5000),
        count(*) FILTER (WHERE duration_ms > 5000 AND duration_ms <= 7500),
        count(*) FILTER (WHERE duration_ms > 7500 AND duration_ms <= 10000),
        count(*) FILTER (WHERE duration_ms > 10000)] AS bucket_counts,
       quantile_cont(duration_ms, 0.5) AS p50_ms,
       quantile_cont(duration_ms, 0.95) AS p95_ms
FROM api_requests GROUP BY method, path, status_code
