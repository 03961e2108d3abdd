SELECT ts::DATE AS day, coalesce(flow, 'other') AS flow, count(*) AS requests,
    count(*) FILTER (is_error) AS failures, count(DISTINCT ip) FILTER (is_error) AS clients_hit,
    min(ts) FILTER (is_error) AS first_failure, max(ts) FILTER (is_error) AS last_failure
FROM access_logs LEFT JOIN endpoint_rules USING (endpoint)
WHERE ts IS NOT NULL
GROUP BY 1, 2
