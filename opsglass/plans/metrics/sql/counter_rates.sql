SELECT instance, series, time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, sum(growth) AS increase,
    count(*) FILTER (fell) AS resets, increase / nullif(sum(elapsed_us) / 1e6, 0) AS rate_per_s
FROM @sample_steps
WHERE ends_with(metric, '_total') AND growth IS NOT NULL
GROUP BY 1, 2, 3
