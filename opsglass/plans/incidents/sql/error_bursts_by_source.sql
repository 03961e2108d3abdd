WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY ip ORDER BY ts) + INTERVAL 5 MINUTES AS after_pause
    FROM access_logs
    WHERE is_error AND ip IS NOT NULL AND ts IS NOT NULL
), bursts AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ip ORDER BY ts) AS burst FROM gaps
)
SELECT ip, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS errors,
    count(DISTINCT endpoint) AS endpoints, count(DISTINCT host) AS hosts
FROM bursts
GROUP BY ip, burst
HAVING count(*) > 2
