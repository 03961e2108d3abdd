WITH sorted AS (
    SELECT endpoint, created_at::DATE AS day, count(*) AS calls, count(*) FILTER (response_ms > 500) AS slow_calls,
        list(response_ms ORDER BY response_ms) AS times
    FROM api_logs
    WHERE response_ms IS NOT NULL AND created_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT * EXCLUDE (times), times[(50 * calls + 99) // 100] AS p50_ms, times[(95 * calls + 99) // 100] AS p95_ms,
    times[(99 * calls + 99) // 100] AS p99_ms
FROM sorted
