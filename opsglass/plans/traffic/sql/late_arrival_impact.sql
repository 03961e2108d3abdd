WITH arrivals AS (
    SELECT *, date_trunc('hour', ts) AS hour_start, ingest_ts >= hour_start + INTERVAL 65 MINUTES AS late
    FROM access_logs
    WHERE ts IS NOT NULL
)
SELECT hour_start, count(*) AS requests, count(*) FILTER (late) AS late_requests,
    max(epoch_us(ingest_ts) - epoch_us(ts)) / 1e6 AS max_delay_s,
    (10000 * count(*) FILTER (NOT late AND is_error IS NOT TRUE) // nullif(requests - late_requests, 0)) / 100
        AS first_pct,
    (10000 * count(*) FILTER (is_error IS NOT TRUE) // requests) / 100 AS final_pct,
    (coalesce(first_pct, 100) < 99) <> (final_pct < 99) AS verdict_changed
FROM arrivals
GROUP BY hour_start
