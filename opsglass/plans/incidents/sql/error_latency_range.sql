SELECT endpoint, status, count(*) AS errors, min(response_ms) AS min_ms, max(response_ms) AS max_ms
FROM access_logs
WHERE is_error
GROUP BY endpoint, status
