SELECT host, check_name, level, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM @health_cycle
GROUP BY host, check_name, level
