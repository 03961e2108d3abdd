WITH hours AS (
    SELECT coalesce(flow, 'other') AS flow, date_trunc('hour', ts) AS hour_start,
        count(*) AS requests, count(*) FILTER (is_error) AS errors
    FROM access_logs LEFT JOIN endpoint_rules USING (endpoint)
    WHERE ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT flow, hour_start, 100 * errors / requests AS burn_1h,
    100 * sum(errors) OVER six_hours / sum(requests) OVER six_hours AS burn_6h,
    100 * sum(errors) OVER to_date / sum(requests) OVER to_date AS burn_to_date,
    100 * sum(errors) OVER to_date > sum(requests) OVER to_date AS exhausted
FROM hours
WINDOW to_date AS (PARTITION BY flow ORDER BY hour_start),
    six_hours AS (PARTITION BY flow ORDER BY hour_start RANGE INTERVAL 5 HOURS PRECEDING)
