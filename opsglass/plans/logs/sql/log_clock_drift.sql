WITH lags AS (
    SELECT DISTINCT line_id, host, log_type, (epoch_us(ingest_ts) - epoch_us(written_ts)) / 1e6 AS lag_s
    FROM @parsed_lines
    WHERE written_ts IS NOT NULL
)
SELECT host, log_type, count(*) AS line_count, min(lag_s) AS min_lag_s,
    list(lag_s ORDER BY lag_s)[(count(*) + 1) // 2] AS median_lag_s, max(lag_s) AS max_lag_s,
    abs(median_lag_s) > 60 AS drifting
FROM lags
GROUP BY host, log_type
