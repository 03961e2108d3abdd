SELECT first(request_id ORDER BY ingest_ts, request_id) AS request_id, min(ingest_ts) AS ingest_ts,
    count(*) AS copies
FROM access_logs
GROUP BY ts, host, ip, method, endpoint, status, response_ms, bytes, is_error
