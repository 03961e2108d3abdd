SELECT date_trunc('hour', ts) AS hour_start, endpoint, count(*) AS requests,
    count(*) FILTER (is_error) AS errors, sum(response_ms)::BIGINT AS total_ms, max(response_ms) AS max_ms
FROM access_logs
WHERE ts IS NOT NULL
GROUP BY 1, 2
