SELECT 'file' AS origin, line_id AS origin_id, host, ingest_ts, log_type, message, []::VARCHAR[] AS tags
FROM raw_logs
UNION ALL
SELECT 'json', payload_id, host, ingest_ts,
    CASE WHEN json_type(doc, '$.log_type') = 'VARCHAR' THEN doc ->> '$.log_type' END,
    CASE WHEN doc IS NULL THEN body WHEN json_type(doc, '$.message') = 'VARCHAR' THEN doc ->> '$.message' END,
    CASE WHEN doc IS NULL THEN ['_jsonparsefailure'] ELSE [] END
FROM @json_objects
WHERE channel = 'logs'
