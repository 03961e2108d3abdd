SELECT date_trunc('hour', ts) AS hour_start, count(*) AS requests, count(*) FILTER (is_error) AS errors,
    (10000 * (requests - errors) // requests) / 100 AS availability_pct,
    ((20000 * errors + requests) // (2 * requests)) / 100 AS error_rate_pct,
    avg(response_ms) AS mean_ms, max(response_ms) AS max_ms
FROM access_logs
WHERE ts IS NOT NULL
GROUP BY 1
