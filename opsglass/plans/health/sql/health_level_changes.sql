SELECT reading_id, check_name, host, ts,
    lag(level) OVER (PARTITION BY host, check_name ORDER BY ts, reading_id) AS previous_level, level
FROM @health_cycle
WHERE check_name <> 'service'
QUALIFY level <> coalesce(previous_level, 'info')
