-- The first sample of each series in each distinct scrape, with its labels as written.
WITH lines AS (
    SELECT scrape_id, instance, ts, unnest(page) AS line, generate_subscripts(page, 1) AS line_number
    FROM (SELECT DISTINCT scrape_id, instance, ts, string_split(body, chr(10)) AS page FROM metric_scrapes)
), matched AS (
    SELECT *, regexp_extract(line,
        '^([A-Za-z_:][A-Za-z0-9_:]*)'
        || '(\{(?:[A-Za-z_]\w*="(?:[^"\\]|\\.)*"(?:,[A-Za-z_]\w*="(?:[^"\\]|\\.)*")*,?)?\})?'
        || ' +([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]Inf)(?: +[+-]?\d+)?$',
        ['metric', 'braces', 'value']) AS part
    FROM lines
), labelled AS (
    SELECT *, list_sort([
        {name: split_part(pair, '=', 1), text: pair[instr(pair, '=') + 2:-2]}
        FOR pair IN regexp_extract_all(part.braces, '\w+="(?:[^"\\]|\\.)*"')]) AS labels
    FROM matched
    WHERE part.metric <> ''
)
SELECT scrape_id, instance, ts, part.metric, labels, part.value::DOUBLE AS value,
    part.metric || if(labels = [], '',
        '{' || array_to_string([l.name || '="' || l.text || '"' FOR l IN labels], ',') || '}') AS series
FROM labelled
WHERE len(list_distinct([l.name FOR l IN labels])) = len(labels)
QUALIFY row_number() OVER (PARTITION BY scrape_id, part.metric, labels ORDER BY line_number) = 1
