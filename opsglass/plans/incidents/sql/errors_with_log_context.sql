WITH candidates AS (
    SELECT request_id, line_id, text, abs(epoch_us(l.ingest_ts) - epoch_us(e.ts)) AS distance
    FROM access_logs e
    LEFT JOIN (SELECT DISTINCT * FROM @error_lines) l ON l.host = e.host
        AND l.ingest_ts BETWEEN e.ts - INTERVAL 60 SECONDS AND e.ts + INTERVAL 60 SECONDS
    WHERE is_error
)
SELECT request_id, count(line_id) AS nearby_lines,
    first(line_id ORDER BY distance, line_id) AS nearest_line_id,
    first(text ORDER BY distance, line_id) AS nearest_text
FROM candidates
GROUP BY request_id
