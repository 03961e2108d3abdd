WITH dated AS (
    SELECT *, ts::DATE AS day,
        count(*) FILTER (is_error) OVER (PARTITION BY ts::DATE, endpoint) AS endpoint_errors,
        count(*) FILTER (is_error) OVER (PARTITION BY ts::DATE, ip) AS ip_errors
    FROM @addressed_requests LEFT JOIN endpoint_rules USING (endpoint)
    WHERE ts IS NOT NULL
)
SELECT day, count(*) AS requests, count(*) FILTER (is_error) AS errors,
    (10000 * (requests - errors) // requests) / 100 AS availability_pct,
    first(endpoint ORDER BY endpoint_errors DESC, endpoint)
        FILTER (is_error AND endpoint IS NOT NULL) AS top_endpoint,
    first(ip ORDER BY ip_errors DESC, ip) FILTER (is_error AND ip IS NOT NULL) AS top_ip,
    ((20000 * count(*) FILTER (is_error AND network = 'Internal') + errors) // (2 * errors)) / 100
        AS internal_pct,
    count(*) FILTER (is_error AND NOT list_contains(allowed_methods, method)) AS wrong_method_errors,
    min(response_ms) FILTER (is_error) AS min_ms, max(response_ms) FILTER (is_error) AS max_ms
FROM dated
GROUP BY day
HAVING availability_pct < 99
