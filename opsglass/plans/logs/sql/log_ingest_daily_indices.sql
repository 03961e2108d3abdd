SELECT line_id, host, index_name, message, coalesce(s.program, a.module) AS origin, a.severity,
    try_cast(coalesce(s.pid, a.pid) AS BIGINT) AS pid, text,
    CASE WHEN log_type IN ('syslog', 'apache_error') AND NOT parsed THEN ['grok_parse_failed']
        WHEN critical THEN ['apache_critical']
        WHEN has_error THEN ['syslog_error']
        ELSE [] END AS tags
FROM @parsed_lines
