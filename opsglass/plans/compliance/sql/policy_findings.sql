-- Every broken rule of both policies, with the audit that it belongs to.
WITH hosts AS (
    SELECT * FROM fleet_hosts WHERE gathered_ts IS NOT NULL
), checks AS (
    SELECT 'baseline' AS audit, host, 'package' AS area, item, item IN packages AS met, 'missing' AS problem
    FROM (SELECT *, unnest(['curl', 'wget', 'git', 'jq', 'htop', 'net-tools', 'sysstat', 'unzip']) AS item FROM hosts)
    UNION ALL
    SELECT 'hardening', host, 'package', item, (item IN packages) IS NOT TRUE, 'banned'
    FROM (SELECT *, unnest(['telnet', 'rsh-client']) AS item FROM hosts)
    UNION ALL
    SELECT 'baseline', host, 'service', item, item IN [s.service FOR s IN services IF s.active AND s.enabled],
        if(item IN [s.service FOR s IN services], 'differs', 'missing')
    FROM (SELECT *, unnest(['docker', 'apache2']) AS item FROM hosts)
    UNION ALL
    SELECT audit, host, 'file', path,
        path IN [f.path FOR f IN files
            IF f.kind = kind AND f.mode = mode AND (owner IS NULL OR f.owner = owner AND f.grp = grp)],
        CASE WHEN path IN [f.path FOR f IN files] THEN 'differs' WHEN path <> '/etc/ssh/sshd_config' THEN 'missing' END
    FROM @policed_files
    UNION ALL
    SELECT if(item = 'hardening_version', 'hardening', 'baseline'), host, 'setting', item,
        item IN [s.name FOR s IN settings IF if(wanted IS NULL,
            regexp_full_match(s.value, '[0-9]+') AND try_cast(s.value AS DOUBLE) <= 3600, s.value = wanted)],
        if(item IN [s.name FOR s IN settings], 'differs', 'missing')
    FROM (
        SELECT *, unnest([
            {item: 'timezone', wanted: 'Africa/Nairobi'}, {item: 'agent_system', wanted: 'true'},
            {item: 'agent_shell', wanted: '/bin/false'}, {item: 'baseline_version', wanted: '1.0'},
            {item: 'hardening_version', wanted: '1.0'}, {item: 'apt_cache_age_s', wanted: NULL}
        ], recursive := true)
        FROM hosts
    )
)
SELECT * EXCLUDE (met) FROM checks WHERE met IS NOT TRUE AND problem IS NOT NULL
