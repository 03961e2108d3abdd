SELECT host_group, service, count(*) AS outages, count(DISTINCT host) AS hosts,
    count(*) - count(recovered_at) AS unresolved, avg(recovery_s) AS mean_recovery_s,
    max(recovery_s) AS max_recovery_s,
    ((20000 * sum(good_restarts) + sum(restarts)) // nullif(2 * sum(restarts), 0)) / 100 AS restart_success_pct
FROM (SELECT *, good_restarts + failed_restarts AS restarts FROM @service_outages)
LEFT JOIN fleet_hosts USING (host)
GROUP BY host_group, service
