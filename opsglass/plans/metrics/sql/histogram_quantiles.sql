WITH labelled AS (
    SELECT [l.text FOR l IN labels IF l.name = 'handler'][1] AS handler,
        [l.text FOR l IN labels IF l.name = 'le'][1] AS bound, growth
    FROM @sample_steps
    WHERE metric = 'http_request_duration_seconds_bucket' AND growth IS NOT NULL
), buckets AS (
    SELECT handler, try_cast(bound AS DOUBLE) AS le, sum(growth) AS n
    FROM labelled
    WHERE handler IS NOT NULL AND regexp_full_match(bound, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|\+Inf')
    GROUP BY 1, 2
), spans AS (
    SELECT *, max(n) FILTER (le = 'inf') OVER (PARTITION BY handler) AS requests,
        max(le) FILTER (isfinite(le)) OVER (PARTITION BY handler) AS top_le,
        lag(le, 1, 0) OVER upwards AS lower_le, lag(n, 1, 0) OVER upwards AS lower_n
    FROM buckets
    WINDOW upwards AS (PARTITION BY handler ORDER BY le)
), estimates AS (
    SELECT handler, requests, q,
        if(le = 'inf', top_le, lower_le + (le - lower_le) * (q * requests - lower_n) / (n - lower_n)) AS estimate
    FROM (SELECT *, unnest([0.5, 0.95]::DOUBLE[]) AS q FROM spans)
    WHERE requests > 0 AND n >= q * requests
    QUALIFY row_number() OVER (PARTITION BY handler, q ORDER BY le) = 1
)
SELECT handler, requests, max(estimate) FILTER (q = 0.5) AS p50_s, max(estimate) FILTER (q = 0.95) AS p95_s
FROM estimates
GROUP BY handler, requests
