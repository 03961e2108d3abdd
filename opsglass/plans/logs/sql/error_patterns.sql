SELECT log_type,
    array_to_string(
        [if(regexp_matches(word, '[0-9]'), '<*>', word) FOR word IN regexp_extract_all(text, '[^ \t]+')], ' '
    ) AS pattern,
    count(*) AS line_count, count(DISTINCT host) AS hosts,
    min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen,
    min(ingest_ts)::DATE = (SELECT max(ingest_ts)::DATE FROM raw_logs) AS is_new
FROM (SELECT DISTINCT * FROM @error_lines)
GROUP BY 1, 2
