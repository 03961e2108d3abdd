SELECT host, log_type, count(*) AS line_count, count(*) FILTER (NOT parsed) AS failed_lines,
    ((20000 * failed_lines + line_count) // (2 * line_count)) / 100 AS failed_pct,
    first(message ORDER BY ingest_ts DESC, line_id DESC) FILTER (NOT parsed) AS example
FROM (SELECT DISTINCT line_id, host, log_type, ingest_ts, message, parsed FROM @parsed_lines)
WHERE log_type IN ('syslog', 'apache_error')
GROUP BY host, log_type
HAVING failed_lines > 0
