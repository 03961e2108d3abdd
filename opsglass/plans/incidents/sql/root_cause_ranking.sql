WITH bad_hours AS (
    SELECT date_trunc('hour', ts) AS hour, count(*) AS requests, count(*) FILTER (is_error) AS errors
    FROM access_logs
    WHERE ts IS NOT NULL
    GROUP BY 1
    HAVING 100 * errors > requests
), breaches AS (
    SELECT hour, min(hour) OVER run AS breach_start, max(hour) OVER run + INTERVAL 1 HOUR AS breach_end,
        sum(requests) OVER run AS breach_requests, (sum(errors) OVER run)::BIGINT AS breach_errors
    FROM (SELECT *, hour - to_hours(row_number() OVER (ORDER BY hour)) AS island FROM bad_hours)
    WINDOW run AS (PARTITION BY island)
), inside AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, ts) AS slot
    FROM access_logs
    JOIN breaches ON hour = date_trunc('hour', ts)
    LEFT JOIN endpoint_rules USING (endpoint)
), symptoms AS (
    SELECT host, time_bucket(INTERVAL 5 MINUTES, ts) AS slot,
        if(service IS NULL, 'resource', 'service_down') AS dimension,
        coalesce(service, replace(check_name, 'elasticsearch', 'search cluster') || ' critical') AS cause
    FROM @health_cycle
    WHERE level = 'critical'
    UNION
    SELECT host, time_bucket(INTERVAL 5 MINUTES, ingest_ts), 'logged_error', origin FROM @error_lines
), blamed AS (
    SELECT request_id, unnest(['client', 'method', 'endpoint', 'host', 'wrong_method']) AS dimension,
        unnest([ip, method, endpoint, host,
            CASE WHEN NOT list_contains(allowed_methods, method) THEN ip END]) AS cause
    FROM inside
    UNION ALL
    SELECT request_id, dimension, cause FROM inside JOIN symptoms USING (host, slot)
), candidates AS (
    SELECT breach_start, breach_end, breach_errors, dimension, cause, count(*) AS requests,
        count(*) FILTER (is_error) AS errors, 2 * errors / (requests + breach_errors) AS score,
        errors > 1 AND score >= 0.1 AS clear
    FROM blamed JOIN inside USING (request_id)
    WHERE cause IS NOT NULL
    GROUP BY breach_start, breach_end, breach_requests, breach_errors, dimension, cause
    HAVING errors * breach_requests > breach_errors * requests OR errors = requests
), entries AS (
    FROM candidates
    UNION ALL BY NAME
    SELECT DISTINCT breach_start, breach_end, breach_errors, 'none' AS dimension, 'no clear cause' AS cause,
        false AS clear
    FROM breaches
    WHERE breach_start NOT IN (SELECT breach_start FROM candidates WHERE clear)
)
SELECT breach_start, breach_end, breach_errors,
    row_number() OVER (PARTITION BY breach_start ORDER BY clear DESC, score DESC NULLS FIRST, dimension, cause)
        AS place,
    dimension, cause, requests, errors, ((20000 * errors + requests) // (2 * requests)) / 100 AS error_rate_pct,
    ((20000 * errors + breach_errors) // (2 * breach_errors)) / 100 AS covered_pct, score, clear
FROM entries
