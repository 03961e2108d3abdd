WITH scraped AS (
    SELECT instance, time_bucket(INTERVAL 15 SECONDS, ts) AS slot_start, bool_or(body IS NOT NULL) AS up
    FROM metric_scrapes
    GROUP BY 1, 2
), grid AS (
    SELECT instance, job,
        unnest((SELECT generate_series(min(slot_start), max(slot_start), INTERVAL 15 SECONDS) FROM scraped))
            AS slot_start
    FROM @scrape_targets
), slots AS (
    SELECT *, min(slot_start) FILTER (up) OVER (PARTITION BY instance ORDER BY slot_start DESC) AS up_again_at
    FROM grid LEFT JOIN scraped USING (instance, slot_start)
)
SELECT instance, job, min(slot_start) AS down_from, up_again_at, count(*) AS missed_slots
FROM slots
WHERE up IS NOT TRUE
GROUP BY instance, job, up_again_at
HAVING count(*) >= 2
