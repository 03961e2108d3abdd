SELECT instance, series, time_bucket(INTERVAL 15 SECONDS, ts) AS slot_start, max(ts) AS sample_ts,
    last(value ORDER BY ts, scrape_id) AS value
FROM @metric_samples
GROUP BY 1, 2, 3
