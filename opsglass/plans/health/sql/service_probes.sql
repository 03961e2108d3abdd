-- The first entry for each watched service in each distinct reading, if it has a probe result.
WITH entries AS (
    SELECT reading_id, host, ts, service, [s FOR s IN services IF s.service = service][1] AS entry
    FROM (SELECT *, unnest(['docker', 'filebeat', 'apache2']) AS service FROM @distinct_readings)
)
SELECT reading_id, service, host, ts, entry.probe_rc, entry.restart_rc, entry.restart_stderr
FROM entries
WHERE entry.probe_rc IS NOT NULL
