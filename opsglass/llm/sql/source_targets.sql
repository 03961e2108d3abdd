WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sizes
    GROUP BY source
), levels(words_per_weight) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT (
        SELECT sum(source_size * if(weight * words_per_weight > 2 * source_size, -0.5, 1.5))::DOUBLE
            / sum(if(weight * words_per_weight > 2 * source_size, 0, weight))
        FROM sources
    )
    FROM levels
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(words_per_weight) FROM levels)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
