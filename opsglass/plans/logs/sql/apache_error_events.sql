SELECT DISTINCT line_id, parsed, a.day, a.month, a.monthday, a.time, a.year, a.module, a.severity,
    try_cast(a.pid AS BIGINT) AS pid, try_cast(a.tid AS BIGINT) AS tid, text AS error_message,
    written_ts AS event_ts, critical
FROM @parsed_lines
WHERE log_type = 'apache_error'
