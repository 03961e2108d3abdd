SELECT endpoint, count(*) AS total_requests, count(*) FILTER (status_code >= 500) AS errors,
    ((20000 * (total_requests - errors) + total_requests) // (2 * total_requests)) / 100 AS availability_pct
FROM api_logs
GROUP BY endpoint
ORDER BY availability_pct
