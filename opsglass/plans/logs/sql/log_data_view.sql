SELECT index_name, line_id, host, ingest_ts, message
FROM @parsed_lines
WHERE starts_with(index_name, 'syslog-') AND ingest_ts::DATE BETWEEN '2026-03-03' AND '2026-03-05'
