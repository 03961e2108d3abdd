SELECT ip, endpoint, method, count(*) AS calls, count(*) FILTER (is_error) AS errors, allowed_methods
FROM access_logs JOIN endpoint_rules USING (endpoint)
WHERE NOT list_contains(allowed_methods, method)
GROUP BY ip, endpoint, method, allowed_methods
