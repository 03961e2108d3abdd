-- Every delivery of an error-tagged line.
SELECT line_id, host, log_type, ingest_ts, coalesce(s.program, a.module) AS origin, text
FROM @parsed_lines
WHERE critical OR has_error
