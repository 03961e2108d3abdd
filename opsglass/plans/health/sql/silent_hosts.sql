WITH readings AS (
    SELECT host, max(ts) AS last_reading FROM host_readings
    WHERE ts <= TIMESTAMPTZ '2026-03-09 00:00:00Z'
    GROUP BY host
), lines AS (
    SELECT host, max(ingest_ts) AS last_log FROM raw_logs
    WHERE ingest_ts <= TIMESTAMPTZ '2026-03-09 00:00:00Z'
    GROUP BY host
)
SELECT host, fleet_hosts.host IS NOT NULL AS listed, last_reading, last_log,
    CASE WHEN last_reading IS NULL THEN 'never'
        WHEN last_reading < TIMESTAMPTZ '2026-03-08 23:55:00Z' THEN 'stale' ELSE 'reporting' END AS agent_state
FROM fleet_hosts FULL JOIN readings USING (host) FULL JOIN lines USING (host)
