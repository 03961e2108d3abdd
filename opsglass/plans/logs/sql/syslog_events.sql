SELECT DISTINCT line_id, parsed, s.stamp AS syslog_timestamp, s.hostname, s.program,
    try_cast(s.pid AS BIGINT) AS pid, text AS syslog_message, written_ts AS event_ts, has_error
FROM @parsed_lines
WHERE log_type = 'syslog'
