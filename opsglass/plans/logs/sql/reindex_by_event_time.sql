SELECT index_type || '-' || strftime(coalesce(written_ts, ingest_ts), '%Y.%m.%d') AS index_name,
    count(*) AS docs,
    count(*) FILTER (written_ts::DATE <> ingest_ts::DATE) AS moved_in,
    count(*) FILTER (written_ts IS NULL) AS fallback_docs
FROM @parsed_lines
GROUP BY 1
