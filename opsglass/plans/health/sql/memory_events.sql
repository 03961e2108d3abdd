SELECT reading_id, host, ts,
    CASE WHEN mem_pct > 90 THEN 'critical' WHEN mem_pct > 75 THEN 'warning' ELSE 'info' END AS level,
    CASE level WHEN 'info' THEN printf('Memory OK: %.1f%% used', mem_pct)
        WHEN 'warning' THEN printf('Memory warning: %.1f%% used', mem_pct)
        ELSE concat(printf('Memory critical: %.1f%% used.', mem_pct),
            printf(' Top process: %s (%.1f%%)', coalesce(top.name, 'unknown'), top.memory_percent)) END AS message,
    CASE level WHEN 'info' THEN 'none' WHEN 'warning' THEN 'none — monitoring'
        ELSE 'reported top process — manual intervention needed' END AS action
FROM @distinct_readings
WHERE NOT isnan(mem_pct)
