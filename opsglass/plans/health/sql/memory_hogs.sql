SELECT top.name, count(*) AS times_top, count(DISTINCT host) AS hosts,
    avg(top.memory_percent) AS mean_percent, max(top.memory_percent) AS max_percent
FROM @distinct_readings
WHERE mem_pct > 90 AND NOT isnan(mem_pct) AND top IS NOT NULL
GROUP BY 1
