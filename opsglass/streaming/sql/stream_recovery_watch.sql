SELECT window_start, window_start + INTERVAL 30 MINUTES AS window_end, count(*) AS requests,
    count(*) FILTER (is_error) AS errors, ((20000 * errors + requests) // (2 * requests)) / 100 AS error_rate_pct,
    (10000 * (requests - errors) // requests) / 100 AS availability_pct, availability_pct > 99 AS recovered
FROM @windowed_requests
GROUP BY window_start
