WITH points AS (
    SELECT host, disk_pct, (epoch_us(ts) - max(epoch_us(ts)) OVER (PARTITION BY host)) / 86400e6 AS days
    FROM @distinct_readings
    WHERE isfinite(disk_pct)
)
SELECT host, count(*) AS readings, regr_slope(disk_pct, days) AS slope_per_day,
    regr_intercept(disk_pct, days) AS fitted_pct,
    CASE WHEN fitted_pct > 85 THEN 0 WHEN slope_per_day > 0.01 THEN (85 - fitted_pct) / slope_per_day END
        AS days_to_critical
FROM points
GROUP BY host
HAVING min(days) < 0
