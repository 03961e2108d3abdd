SELECT reading_id, host, ts,
    CASE WHEN disk_pct > 85 THEN 'critical' WHEN disk_pct > 70 THEN 'warning' ELSE 'info' END AS level,
    CASE level WHEN 'info' THEN printf('Disk OK: %.1f%% used', disk_pct)
        ELSE printf('Disk %s: %.1f%% used on /', level, disk_pct) END AS message,
    CASE level WHEN 'info' THEN 'none' WHEN 'warning' THEN 'none — monitoring'
        ELSE 'clean journal logs older than 3 days' END AS action
FROM @distinct_readings
WHERE NOT isnan(disk_pct)
