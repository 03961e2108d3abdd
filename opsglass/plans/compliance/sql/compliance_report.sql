SELECT host, os, kernel, uptime_s, CASE WHEN gathered_ts IS NOT NULL THEN coalesce(n, 0) END AS findings,
    CASE WHEN gathered_ts IS NULL THEN 'unreachable' WHEN n IS NULL THEN 'compliant' ELSE 'drifted' END AS status
FROM fleet_hosts LEFT JOIN (SELECT host, count(*) AS n FROM @policy_findings GROUP BY host) USING (host)
