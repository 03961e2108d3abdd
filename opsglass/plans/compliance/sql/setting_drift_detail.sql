SELECT host, item AS setting,
    CASE item WHEN 'timezone' THEN 'Africa/Nairobi' WHEN 'agent_system' THEN 'true'
        WHEN 'agent_shell' THEN '/bin/false' WHEN 'apt_cache_age_s' THEN 'at most 3600' ELSE '1.0' END AS expected,
    list_sort(list_distinct([s.value FOR s IN coalesce(settings, []) IF s.name = item])) AS actual
FROM @policy_findings JOIN fleet_hosts USING (host)
WHERE area = 'setting'
