WITH events AS (
    SELECT * FROM @merge_log_sources
), parsed_events AS (
    WITH raw_logs AS (SELECT * FROM events) SELECT * FROM @parsed_lines
)
SELECT index_name, count(*) AS docs, count(*) FILTER (tags <> []) AS json_failed,
    count(*) FILTER (log_type IN ('syslog', 'apache_error') AND NOT parsed) AS parse_failed,
    count(*) FILTER (critical) AS apache_critical, count(*) FILTER (has_error) AS syslog_error
FROM parsed_events
GROUP BY index_name
