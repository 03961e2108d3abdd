SELECT request_id, ts, host, ip, endpoint, status, response_ms
FROM access_logs
WHERE method = 'POST' AND status BETWEEN 500 AND 599 AND response_ms > 500
    AND ts >= TIMESTAMPTZ '2026-03-03 00:00:00Z' AND ts < TIMESTAMPTZ '2026-03-08 00:00:00Z'
