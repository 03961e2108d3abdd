WITH typed AS (
    SELECT payload_id, host, doc,
        CASE WHEN regexp_full_match(doc ->> '$.timestamp',
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN try_cast(doc ->> '$.timestamp' AS TIMESTAMPTZ) END AS ts,
        CASE WHEN json_type(doc, '$.ip') = 'VARCHAR' THEN doc ->> '$.ip' END AS ip,
        CASE WHEN json_type(doc, '$.method') = 'VARCHAR' THEN doc ->> '$.method' END AS method,
        CASE WHEN json_type(doc, '$.endpoint') = 'VARCHAR' THEN doc ->> '$.endpoint' END AS endpoint,
        CASE WHEN json_type(doc, '$.status') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.status' AS INT) END AS status,
        CASE WHEN json_type(doc, '$.response_ms') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.response_ms' AS INT) END AS response_ms,
        CASE WHEN json_type(doc, '$.bytes') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.bytes' AS BIGINT) END AS bytes
    FROM @json_objects
    WHERE channel = 'requests'
), judged AS (
    SELECT *,
        CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN json_type(doc, '$.status') <> 'NULL' AND status IS NULL
                OR json_type(doc, '$.response_ms') <> 'NULL' AND response_ms IS NULL
                OR json_type(doc, '$.bytes') <> 'NULL' AND bytes IS NULL THEN 'bad_number'
        END AS reject_reason
    FROM typed
)
SELECT payload_id, host, ts, ip, method, endpoint, status, response_ms, bytes, status >= 400 AS is_error,
    reject_reason
FROM judged
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT payload_id, host, reject_reason FROM judged WHERE reject_reason IS NOT NULL
