-- Every request with the number and the network of its address, if that is IPv4.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(ip, '\d{1,3}(\.\d{1,3}){3}')
        THEN string_split(ip, '.')::BIGINT[] END AS o
    FROM access_logs
)
SELECT * EXCLUDE (o),
    CASE WHEN list_max(o) <= 255 THEN o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] END AS address,
    CASE WHEN address IS NULL THEN NULL
        WHEN o[1] = 10 OR o[1] = 172 AND o[2] BETWEEN 16 AND 31 OR o[1] = 192 AND o[2] = 168 THEN 'Internal'
        ELSE 'External' END AS network
FROM split
