SELECT (row_number() OVER (ORDER BY errors DESC, endpoint))::INT AS place, endpoint, errors, total_errors,
    if(total_errors > 2, 'ALERT', 'OK') AS verdict
FROM (SELECT *, (SELECT count(*) FROM access_logs WHERE is_error) AS total_errors FROM @errors_by_endpoint)
