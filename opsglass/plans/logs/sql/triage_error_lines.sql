WITH phrased AS (
    SELECT DISTINCT line_id, host, log_type, text,
        CASE WHEN contains(text, 'with 0 errors') THEN 'with 0 errors'
            WHEN contains(text, 'will retry') THEN 'will retry'
            WHEN contains(text, '(ignored)') THEN '(ignored)' END AS noise_phrase
    FROM @error_lines
)
SELECT line_id, host, log_type, text, if(noise_phrase IS NULL, 'real', 'noise') AS verdict, noise_phrase
FROM phrased
