-- Every finite sample with the step from the one before it in its series.
SELECT *, value < lag(value) OVER in_time AS fell,
    if(fell, value, value - lag(value) OVER in_time) AS growth,
    epoch_us(ts) - epoch_us(lag(ts) OVER in_time) AS elapsed_us
FROM @metric_samples
WHERE isfinite(value)
WINDOW in_time AS (PARTITION BY instance, series ORDER BY ts, scrape_id)
