SELECT host, coalesce(reject_reason, 'stored') AS outcome, date_trunc('hour', coalesce(ts, ingest_ts)) AS hour_start,
    count(*) AS documents, count(*) FILTER (is_error) AS errors
FROM @request_doc_ingest JOIN json_payloads USING (payload_id, host)
GROUP BY 1, 2, 3
