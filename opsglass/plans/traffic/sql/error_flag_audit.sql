SELECT host, count(*) AS requests,
    count(*) FILTER (status >= 400 AND is_error IS NOT TRUE) AS unflagged_errors,
    count(*) FILTER (status < 400 AND is_error) AS false_alarms,
    (10000 * count(*) FILTER (is_error IS NOT TRUE) // requests) / 100 AS availability_by_flag,
    (10000 * count(*) FILTER (status < 400) // requests) / 100 AS availability_by_status
FROM access_logs
WHERE status IS NOT NULL
GROUP BY host
HAVING unflagged_errors + false_alarms > 0
