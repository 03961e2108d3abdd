WITH networks AS (
    SELECT network, count(*) AS errors, count(DISTINCT ip) AS sources, sum(count(*)) OVER () AS total
    FROM @addressed_requests
    WHERE is_error
    GROUP BY network
)
SELECT network, errors, sources, ((20000 * errors + total) // (2 * total)) / 100 AS share_pct FROM networks
