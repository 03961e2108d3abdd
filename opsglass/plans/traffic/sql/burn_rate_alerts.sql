WITH busy AS (
    SELECT coalesce(flow, 'other') AS flow, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS checked_at,
        count(*) AS n, count(*) FILTER (is_error) AS e
    FROM access_logs LEFT JOIN endpoint_rules USING (endpoint)
    WHERE ts IS NOT NULL
    GROUP BY 1, 2
), watched AS (
    SELECT DISTINCT flow, unnest(generate_series(hour, hour + INTERVAL 7 HOURS, INTERVAL 1 MINUTE)) AS checked_at
    FROM (SELECT DISTINCT flow, date_trunc('hour', checked_at) AS hour FROM busy)
), minutes AS (
    FROM watched LEFT JOIN busy USING (flow, checked_at) WHERE checked_at <= (SELECT max(checked_at) FROM busy)
), checks AS (
    SELECT flow, alert, checked_at, 100 * sum(e) OVER long / sum(n) OVER long AS burn,
        coalesce(burn > factor AND 100 * sum(e) OVER short / sum(n) OVER short > factor, false) AS firing
    FROM (
        SELECT *, unnest(['fast', 'slow']) AS alert, unnest([60, 360]) AS span, unnest([14.4, 6]) AS factor
        FROM minutes
    )
    WINDOW long AS (PARTITION BY flow, alert ORDER BY checked_at RANGE to_minutes(span - 1) PRECEDING),
        short AS (PARTITION BY flow, alert ORDER BY checked_at RANGE to_minutes(span // 12 - 1) PRECEDING)
), resolved AS (
    SELECT *, min(checked_at) FILTER (NOT firing) OVER (PARTITION BY flow, alert ORDER BY checked_at DESC)
        AS resolved_at
    FROM checks
)
SELECT flow, alert, min(checked_at) AS fired_at, resolved_at, max(burn) AS peak_burn
FROM resolved
WHERE firing
GROUP BY flow, alert, resolved_at
