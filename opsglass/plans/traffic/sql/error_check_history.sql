WITH arrivals AS (
    SELECT date_trunc('minute', ingest_ts) + INTERVAL 1 MINUTE AS checked_at, count(*) FILTER (is_error) AS n
    FROM access_logs
    GROUP BY 1
), checks AS (
    SELECT unnest(generate_series(min(checked_at), max(checked_at), INTERVAL 1 MINUTE)) AS checked_at
    FROM arrivals
)
SELECT checked_at, coalesce(n, 0) AS new_errors,
    (sum(new_errors) OVER (ORDER BY checked_at))::BIGINT AS total_errors,
    if(total_errors > 2, 'ALERT', 'OK') AS verdict
FROM checks LEFT JOIN arrivals USING (checked_at)
