WITH latest AS (
    SELECT *, CASE WHEN isfinite(disk_pct) THEN ceil(disk_pct) END AS disk,
        round_even(100 * mem_used::DOUBLE / nullif(mem_total, 0), 0) AS memory,
        try_cast(regexp_extract(loadavg, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)(\s|$)', 1) AS DOUBLE) AS load
    FROM host_readings
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY ts DESC, reading_id DESC) = 1
), availability AS (
    SELECT (10000 * count(*) FILTER (is_error IS NOT TRUE) // count(*)) / 100 AS figure
    FROM access_logs
    HAVING count(*) > 0
)
SELECT host, 'disk' AS item, CASE WHEN disk > 85 THEN 'FAIL' WHEN disk > 70 THEN 'WARN' ELSE 'PASS' END AS verdict,
    disk AS figure
FROM latest
UNION ALL
SELECT host, 'memory', CASE WHEN memory > 90 THEN 'FAIL' WHEN memory > 75 THEN 'WARN' ELSE 'PASS' END, memory
FROM latest
UNION ALL
SELECT host, 'load', 'PASS', load FROM latest
UNION ALL
SELECT host, item, if(item IN [s.service FOR s IN services IF s.probe_rc = 0], 'PASS', 'FAIL'), NULL
FROM (SELECT *, unnest(['docker', 'filebeat', 'apache2']) AS item FROM latest)
UNION ALL
SELECT host, item,
    if(item IN [c.container FOR c IN containers IF if(item = 'elasticsearch', c.health = 'healthy', c.running)],
        'PASS', 'FAIL'), NULL
FROM (SELECT *, unnest(['elasticsearch', 'kibana', 'logstash']) AS item FROM latest)
UNION ALL
SELECT host, 'cluster', CASE cluster_status WHEN 'green' THEN 'PASS' WHEN 'yellow' THEN 'WARN' ELSE 'FAIL' END, NULL
FROM latest
UNION ALL
SELECT NULL, 'documents', 'PASS', (SELECT count(*) FROM raw_logs) + (SELECT count(*) FROM access_logs)
UNION ALL
SELECT NULL, 'availability', if(figure < 99, 'FAIL', 'PASS'), figure FROM availability
