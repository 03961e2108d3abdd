SELECT instance, series, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, count(*) AS samples,
    count(*) FILTER (NOT isfinite(value)) AS non_finite,
    min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value,
    last(value ORDER BY ts, scrape_id) FILTER (isfinite(value)) AS latest_value
FROM @metric_samples
GROUP BY 1, 2, 3
