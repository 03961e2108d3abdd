-- Every raw_logs row with the fields of its line form, its written time and its daily index.
WITH forms AS (
    SELECT *,
        regexp_extract(CASE WHEN log_type = 'syslog' THEN message END,
            '(\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}(?::?\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?)'
            || ' ([0-9A-Za-z][0-9A-Za-z.-]*) (\w+)(?:\[([1-9]\d*)\])?: (.*)',
            ['stamp', 'hostname', 'program', 'pid', 'text']) AS s_match,
        regexp_extract(CASE WHEN log_type = 'apache_error' THEN message END,
            '\[((?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)[a-z]*)'
            || ' ((?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]*)'
            || ' (\d{1,2}) (\d{1,2}:\d{2}:\d{2}(?:[.,]\d+)?) (\d{4}|\d{2})\]'
            || ' \[(.*?):(\w+)\] \[pid (\d+):tid (\d+)\] (.*)',
            ['day', 'month', 'monthday', 'time', 'year', 'module', 'severity', 'pid', 'tid', 'text']
        ) AS a_match
    FROM raw_logs
), matches AS (
    SELECT * EXCLUDE (s_match, a_match),
        CASE WHEN s_match.stamp <> '' THEN s_match END AS s,
        CASE WHEN a_match.day <> '' THEN a_match END AS a
    FROM forms
), clocks AS (
    SELECT *,
        regexp_extract(
            coalesce(s.stamp[12:], regexp_replace(a.time, '^(\d):', '0\1:')),
            '^(\d\d):?(\d\d):?(\d\d)?[.,]?(\d*)(Z|([+-])(\d\d):?(\d\d))?$',
            ['h', 'm', 's', 'fraction', 'zone', 'sign', 'zone_h', 'zone_m']) AS clock,
        coalesce(
            try_strptime(s.stamp[:10], '%Y-%m-%d'),
            try_strptime(right('20' || a.year, 4) || ' ' || a.month[:3] || ' ' || a.monthday, '%Y %b %d')
        ) AS midnight
    FROM matches
)
SELECT * EXCLUDE (clock, midnight),
    coalesce(s.text, a.text) AS text,
    coalesce(s.text, a.text) IS NOT NULL AS parsed,
    coalesce(a.severity IN ('error', 'crit'), false) AS critical,
    coalesce(regexp_matches(s.text, 'error|Error|ERROR|failed|Failed'), false) AS has_error,
    coalesce(nullif(log_type, ''), 'unknown') AS index_type,
    index_type || '-' || strftime(ingest_ts, '%Y.%m.%d') AS index_name,
    CASE WHEN clock.h < '24' AND clock.m < '60' AND clock.s < '60'
            AND clock.zone_h < '24' AND clock.zone_m < '60'
        THEN (midnight + to_hours(('0' || clock.h)::INT) + to_minutes(('0' || clock.m)::INT)
            + to_seconds(('0' || clock.s)::INT) + to_microseconds(rpad(clock.fraction, 6, '0')::INT)
            - to_minutes(if(clock.zone = '', 180, (clock.sign || '1')::INT
                * (('0' || clock.zone_h)::INT * 60 + ('0' || clock.zone_m)::INT)))
        )::TIMESTAMPTZ
    END AS written_ts
FROM clocks
