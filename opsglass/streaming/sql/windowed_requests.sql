-- Every request once for each of the thirty half-hour windows that hold it.
SELECT endpoint, is_error, date_trunc('minute', ts) - to_minutes(unnest(range(30))) AS window_start
FROM access_logs
WHERE ts IS NOT NULL
