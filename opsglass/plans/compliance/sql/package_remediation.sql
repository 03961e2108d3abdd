WITH hosts AS (
    SELECT host, list_distinct(coalesce(packages, [])) AS installed FROM fleet_hosts WHERE gathered_ts IS NOT NULL
), changes AS (
    SELECT *,
        list_sort([p FOR p IN ['curl', 'wget', 'git', 'jq', 'htop', 'net-tools', 'sysstat', 'unzip']
            IF p NOT IN installed]) AS to_install,
        list_sort([p FOR p IN ['telnet', 'rsh-client'] IF p IN installed]) AS to_remove
    FROM hosts
)
SELECT host, to_install, to_remove, len(to_install) + len(to_remove) > 0 AS changed,
    (len(installed) + len(to_install) - len(to_remove))::INT AS packages_after
FROM changes
