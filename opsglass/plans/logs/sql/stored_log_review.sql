SELECT ingest_ts::DATE AS day, log_type, origin, count(*) AS line_count, count(DISTINCT host) AS hosts,
    count(*) FILTER (is_error) AS error_lines, count(*) FILTER (is_real) AS real_errors,
    last(text ORDER BY ingest_ts, line_id) FILTER (is_real) AS latest_real_text
FROM (
    SELECT DISTINCT line_id, host, log_type, ingest_ts, coalesce(s.program, a.module) AS origin, text,
        critical OR has_error AS is_error,
        is_error AND NOT regexp_matches(text, 'with 0 errors|will retry|\(ignored\)') AS is_real
    FROM @parsed_lines
    WHERE log_type IN ('syslog', 'apache_error')
)
GROUP BY 1, 2, 3
