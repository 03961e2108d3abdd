SELECT index_name, count(*) AS docs, count(*) - count(DISTINCT line_id) AS redelivered,
    (SELECT count(*) FROM raw_logs) AS total_docs
FROM @parsed_lines
GROUP BY index_name
