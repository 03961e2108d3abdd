SELECT reading_id, service, host, ts, if(probe_rc = 0, 'info', 'critical') AS level,
    if(probe_rc = 0, 'Service OK: ', 'Service DOWN: ') || service AS message,
    CASE WHEN probe_rc = 0 THEN 'none'
        WHEN restart_rc = 0 THEN 'restarted ' || service || ' successfully'
        WHEN restart_rc IS NULL THEN 'restart ' || service
        ELSE concat('failed to restart ', service, ': ', restart_stderr) END AS action
FROM @service_probes
