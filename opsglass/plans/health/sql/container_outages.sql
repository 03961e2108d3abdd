WITH numbered AS (
    SELECT *, row_number() OVER in_time - failing_streak AS run, lead(ts) OVER in_time AS next_ts
    FROM @container_health_states
    WINDOW in_time AS (PARTITION BY host, container ORDER BY ts, probe_id)
)
SELECT host, container, arg_min(probe_id, failing_streak) AS first_probe_id, min(ts) AS started_at,
    last(next_ts ORDER BY failing_streak) AS recovered_at, max(failing_streak) AS failed_probes
FROM numbered
WHERE failing_streak > 0
GROUP BY host, container, run
HAVING bool_or(state = 'unhealthy')
