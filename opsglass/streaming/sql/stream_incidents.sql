WITH windows AS (
    SELECT flow, window_start + INTERVAL 30 MINUTES AS window_end,
        (10000 * count(*) FILTER (is_error IS NOT TRUE) // count(*)) / 100 AS pct
    FROM @windowed_requests JOIN endpoint_rules USING (endpoint)
    WHERE flow IS NOT NULL
    GROUP BY flow, window_start
), closing AS (
    SELECT *, min(window_end) FILTER (pct > 99) OVER (PARTITION BY flow ORDER BY window_end DESC) AS closed_at
    FROM windows
)
SELECT flow, min(window_end) AS opened_at, closed_at, count(*) AS breach_windows, min(pct) AS worst_pct
FROM closing
WHERE pct < 99
GROUP BY flow, closed_at
