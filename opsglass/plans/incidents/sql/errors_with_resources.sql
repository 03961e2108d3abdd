SELECT request_id, e.host, e.ts, reading_id, r.ts AS reading_ts, disk_pct, mem_pct, loadavg
FROM access_logs e
LEFT JOIN host_readings r ON r.host = e.host AND r.ts BETWEEN e.ts - INTERVAL 5 MINUTES AND e.ts
WHERE is_error
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY r.ts DESC, reading_id DESC) = 1
