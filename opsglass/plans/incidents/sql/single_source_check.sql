WITH sources AS (
    SELECT date_trunc('hour', ts) AS hour_start, ip, count(*) AS n
    FROM access_logs
    WHERE is_error AND ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT hour_start, sum(n)::BIGINT AS errors,
    first(ip ORDER BY n DESC, ip) FILTER (ip IS NOT NULL) AS top_ip,
    coalesce(max(n) FILTER (ip IS NOT NULL), 0) AS top_errors,
    ((20000 * top_errors + errors) // (2 * errors)) / 100 AS top_share_pct,
    errors > 2 AND 100 * top_errors >= 80 * errors AS single_source
FROM sources
GROUP BY hour_start
