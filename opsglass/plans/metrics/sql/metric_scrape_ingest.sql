SELECT scrape_id, series, ts, job, instance, metric,
    [l.name || '=' || array_to_string([
        CASE piece WHEN '\\' THEN '\' WHEN '\"' THEN '"' WHEN '\n' THEN chr(10) ELSE piece END
        FOR piece IN regexp_extract_all(l.text, '\\.|[^\\]+')], '') FOR l IN labels] AS labels,
    value
FROM @metric_samples LEFT JOIN @scrape_targets USING (instance)
