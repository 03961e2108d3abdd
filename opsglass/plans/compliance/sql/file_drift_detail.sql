WITH entries AS (
    SELECT *, [f FOR f IN files IF f.path = path][1] AS entry FROM @policed_files
), attributes AS (
    SELECT host, path, unnest(['kind', 'mode', 'owner', 'grp']) AS attribute,
        unnest([kind, mode, owner, grp]) AS expected, unnest([entry.kind, entry.mode, entry.owner, entry.grp]) AS actual
    FROM entries
    WHERE entry IS NOT NULL
)
SELECT * FROM attributes WHERE expected IS NOT NULL AND actual IS DISTINCT FROM expected
UNION ALL
SELECT host, path, 'exists', 'true', 'false' FROM entries WHERE entry IS NULL AND path <> '/etc/ssh/sshd_config'
