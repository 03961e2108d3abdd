WITH requests AS (
    SELECT host, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, count(*) AS failed_requests
    FROM access_logs
    WHERE is_error
    GROUP BY 1, 2
), lines AS (
    SELECT host, time_bucket(INTERVAL 5 MINUTES, ingest_ts) AS window_start, count(*) AS error_lines
    FROM @error_lines
    GROUP BY 1, 2
)
SELECT * FROM requests JOIN lines USING (host, window_start)
