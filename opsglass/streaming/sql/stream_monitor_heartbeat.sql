WITH arrivals AS (
    SELECT date_trunc('minute', ingest_ts) + INTERVAL 1 MINUTE AS checked_at, endpoint, is_error FROM access_logs
), steps AS (
    SELECT endpoint, checked_at, sum(count(*)) OVER in_time AS errors,
        coalesce(lead(checked_at) OVER in_time, (SELECT max(checked_at) + INTERVAL 1 MINUTE FROM arrivals)) AS ends
    FROM arrivals
    WHERE is_error AND endpoint IS NOT NULL
    GROUP BY endpoint, checked_at
    WINDOW in_time AS (PARTITION BY endpoint ORDER BY checked_at)
), worst AS (
    SELECT checked_at, list(endpoint || ': ' || errors || ' errors' ORDER BY errors DESC, endpoint)[:10] AS lines
    FROM (SELECT endpoint, errors, unnest(range(checked_at, ends, INTERVAL 1 MINUTE)) AS checked_at FROM steps)
    GROUP BY checked_at
)
SELECT checked_at, coalesce(n, 0) AS new_requests, n IS NULL AS idle, total_errors, verdict,
    coalesce(lines, []) AS endpoint_lines
FROM @error_check_history
LEFT JOIN (SELECT checked_at, count(*) AS n FROM arrivals GROUP BY 1) USING (checked_at)
LEFT JOIN worst USING (checked_at)
