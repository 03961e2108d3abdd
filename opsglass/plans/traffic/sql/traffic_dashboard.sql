WITH panels AS (
    SELECT 'status' AS panel, status::VARCHAR AS bucket, count(*) AS requests FROM access_logs GROUP BY status
    UNION ALL
    SELECT 'endpoint', endpoint, count(*) FROM access_logs GROUP BY endpoint
    UNION ALL
    SELECT 'errors', NULL, count(*) FROM access_logs WHERE is_error
)
SELECT panel, bucket, requests, ((20000 * requests + total) // nullif(2 * total, 0)) / 100 AS share_pct
FROM (SELECT *, (SELECT count(*) FROM access_logs) AS total FROM panels)
