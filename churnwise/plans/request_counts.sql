-- Requests and server errors by method, path and status code.
SELECT method, path, status_code, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status_code >= 500)::BIGINT AS errors
FROM api_requests GROUP BY method, path, status_code
