WITH hours AS (
    SELECT date_trunc('hour', ts) AS hour, 10000 * count(*) FILTER (is_error IS NOT TRUE) // count(*) AS basis_points
    FROM access_logs
    WHERE ts IS NOT NULL
    GROUP BY 1
), incidents AS (
    SELECT min(hour) AS opened_at, closed_at
    FROM (SELECT *, min(hour) FILTER (basis_points > 9900) OVER (ORDER BY hour DESC) AS closed_at FROM hours)
    WHERE basis_points < 9900
    GROUP BY closed_at
), inside AS (
    FROM incidents
    JOIN access_logs ON ts >= opened_at AND ts < coalesce(closed_at, 'infinity')
    LEFT JOIN endpoint_rules USING (endpoint)
), counts AS (
    SELECT opened_at, kind, value, count(*) AS n
    FROM (
        SELECT opened_at, unnest(['endpoint', 'ip', 'flow']) AS kind, unnest([endpoint, ip, flow]) AS value
        FROM inside
        WHERE is_error
    )
    WHERE value IS NOT NULL
    GROUP BY 1, 2, 3
), lists AS (
    SELECT opened_at,
        list(value || ': ' || n ORDER BY n DESC, value) FILTER (kind = 'endpoint') AS endpoints,
        list(value || ': ' || n ORDER BY n DESC, value) FILTER (kind = 'ip') AS sources,
        list(value || ': ' || n ORDER BY n DESC, value) FILTER (kind = 'flow') AS flows
    FROM counts
    GROUP BY 1
)
SELECT opened_at, closed_at, requests, errors, (10000 * (requests - errors) // requests) / 100 AS availability_pct,
    coalesce(endpoints[:10], []) AS endpoint_lines, coalesce(sources[:10], []) AS source_lines,
    coalesce(flows, []) AS impact_lines
FROM (SELECT opened_at, closed_at, count(*) AS requests, count(*) FILTER (is_error) AS errors FROM inside GROUP BY 1, 2)
LEFT JOIN lists USING (opened_at)
