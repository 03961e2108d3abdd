WITH numbered AS (
    SELECT *, count(*) FILTER (probe_rc = 0) OVER in_time AS ups, lead(ts) OVER in_time AS next_ts
    FROM @service_probes
    WINDOW in_time AS (PARTITION BY host, service ORDER BY ts, reading_id)
)
SELECT host, service, first(reading_id ORDER BY ts, reading_id) AS first_reading_id, min(ts) AS started_at,
    last(next_ts ORDER BY ts, reading_id) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS recovery_s, count(*) AS down_checks,
    count(*) FILTER (restart_rc = 0) AS good_restarts, count(*) FILTER (restart_rc <> 0) AS failed_restarts
FROM numbered
WHERE probe_rc <> 0
GROUP BY host, service, ups
