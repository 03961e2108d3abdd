WITH scoped AS (
    SELECT 'host_day' AS scope, ts::DATE AS day, host, is_error FROM access_logs
    UNION ALL SELECT 'day', ts::DATE, NULL, is_error FROM access_logs
    UNION ALL SELECT 'host', NULL, host, is_error FROM access_logs
    UNION ALL SELECT 'all', NULL, NULL, is_error FROM access_logs
)
SELECT scope, day, host, count(*) AS requests, count(*) FILTER (is_error) AS errors,
    (10000 * (requests - errors) // requests) / 100 AS availability_pct,
    if(availability_pct < 99, 'FAIL', 'PASS') AS verdict
FROM scoped
GROUP BY scope, day, host
