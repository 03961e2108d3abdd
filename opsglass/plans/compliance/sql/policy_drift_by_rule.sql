WITH reachable AS (
    SELECT host, host_group, count(*) OVER (PARTITION BY host_group) AS group_hosts
    FROM fleet_hosts
    WHERE gathered_ts IS NOT NULL
)
SELECT host_group, area, item, count(*) AS hosts, group_hosts,
    ((20000 * hosts + group_hosts) // (2 * group_hosts)) / 100 AS share_pct
FROM @policy_findings JOIN reachable USING (host)
GROUP BY host_group, area, item, group_hosts
