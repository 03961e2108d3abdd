WITH last AS (
    SELECT time_bucket(INTERVAL 15 SECONDS, max(ts) + INTERVAL 14999999 MICROSECONDS) AS last_check FROM metric_scrapes
), seen AS (
    FROM (
        SELECT *, time_bucket(INTERVAL 15 SECONDS, ts) + to_seconds(15 * unnest(range(21))) AS checked_at
        FROM @metric_samples
        WHERE metric IN ('node_load1', 'node_memory_available_bytes')
    )
    WHERE checked_at >= ts AND checked_at < ts + INTERVAL 5 MINUTES AND checked_at <= (FROM last)
    QUALIFY row_number() OVER (PARTITION BY instance, series, checked_at ORDER BY ts DESC, scrape_id DESC) = 1
), holding AS (
    SELECT if(metric = 'node_load1', 'high_load', 'low_memory') AS rule, instance, series, checked_at,
        checked_at - to_seconds(15 * row_number() OVER (PARTITION BY instance, series ORDER BY checked_at)) AS run
    FROM seen
    WHERE NOT isnan(value) AND if(metric = 'node_load1', value > 1.5, value < 3e9)
)
SELECT rule, instance, series, min(checked_at) AS pending_at,
    CASE WHEN count(*) > 8 THEN pending_at + INTERVAL 2 MINUTES END AS fired_at,
    CASE WHEN max(checked_at) < (FROM last) THEN max(checked_at) + INTERVAL 15 SECONDS END AS ended_at
FROM holding
GROUP BY rule, instance, series, run
