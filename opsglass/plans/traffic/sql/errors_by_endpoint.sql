SELECT endpoint, count(*) AS errors
FROM access_logs
WHERE is_error AND endpoint IS NOT NULL
GROUP BY endpoint
ORDER BY errors DESC, endpoint
LIMIT 10
