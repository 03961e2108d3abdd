WITH current_readings AS (
    SELECT * FROM host_readings
    WHERE ts <= TIMESTAMPTZ '2026-03-09 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY ts DESC, reading_id DESC) = 1
)
SELECT DISTINCT line_id, host, log_type, ingest_ts
FROM raw_logs
WHERE ingest_ts < TIMESTAMPTZ '2026-03-06 00:00:00Z'
    AND host IN (SELECT host FROM current_readings WHERE disk_pct > 85 AND NOT isnan(disk_pct))
