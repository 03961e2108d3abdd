WITH grid AS (
    SELECT instance,
        unnest(range(TIMESTAMPTZ '2026-03-08 23:30:00Z', TIMESTAMPTZ '2026-03-09 00:00:00Z', INTERVAL 15 SECONDS))
            AS slot_start,
        job
    FROM @scrape_targets
), answers AS (
    SELECT DISTINCT instance, time_bucket(INTERVAL 15 SECONDS, ts) AS slot_start, 1 AS answered
    FROM metric_scrapes
    WHERE body IS NOT NULL
)
SELECT grid.*, coalesce(answered, 0) AS up FROM grid LEFT JOIN answers USING (instance, slot_start)
