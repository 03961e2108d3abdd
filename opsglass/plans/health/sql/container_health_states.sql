WITH probes AS (
    SELECT DISTINCT probe_id, host, container, ts,
        coalesce(exit_code = 0 AND (duration_s IS NULL OR duration_s <= 5), false) AS ok
    FROM container_probes
), numbered AS (
    SELECT *, count(*) FILTER (ok) OVER (PARTITION BY host, container ORDER BY ts, probe_id) AS successes
    FROM probes
)
SELECT probe_id, host, container, ts,
    count(*) FILTER (NOT ok) OVER (PARTITION BY host, container, successes ORDER BY ts, probe_id) AS failing_streak,
    CASE WHEN failing_streak >= 5 THEN 'unhealthy' WHEN successes > 0 THEN 'healthy' ELSE 'starting' END AS state
FROM numbered
