-- Every reachable host with every file rule of both policies.
SELECT host, files, unnest([
    {audit: 'baseline', path: '/opt/sre/monitoring', kind: 'directory', mode: '0755', owner: 'root', grp: 'root'},
    {audit: 'baseline', path: '/opt/sre/monitoring/morning_check.sh', kind: 'file', mode: '0755', owner: 'root',
        grp: 'root'},
    {audit: 'baseline', path: '/etc/sre-baseline', kind: 'file', mode: '0644', owner: NULL, grp: NULL},
    {audit: 'hardening', path: '/var/log/sre-audit', kind: 'directory', mode: '0750', owner: 'root', grp: 'adm'},
    {audit: 'hardening', path: '/etc/passwd', kind: 'file', mode: '0644', owner: 'root', grp: 'root'},
    {audit: 'hardening', path: '/etc/shadow', kind: 'file', mode: '0640', owner: 'root', grp: 'shadow'},
    {audit: 'hardening', path: '/etc/ssh/sshd_config', kind: 'file', mode: '0600', owner: 'root', grp: 'root'},
    {audit: 'hardening', path: '/etc/sre-security-hardening', kind: 'file', mode: '0644', owner: NULL, grp: NULL}
], recursive := true)
FROM fleet_hosts
WHERE gathered_ts IS NOT NULL
