SELECT max(ingest_ts) AS checked_at, count(*) FILTER (is_error) AS total_errors,
    if(total_errors > 2, 'ALERT', 'OK') AS verdict,
    if(total_errors > 2, '!! ALERT: Error count ' || total_errors || ' exceeds threshold 2',
        'OK: Error count within threshold') AS verdict_line,
    (SELECT coalesce(list(endpoint || ': ' || errors || ' errors' ORDER BY errors DESC, endpoint), [])
        FROM @errors_by_endpoint) AS endpoint_lines
FROM access_logs
